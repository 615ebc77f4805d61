"""Customers, merchants, devices and their alerts."""
