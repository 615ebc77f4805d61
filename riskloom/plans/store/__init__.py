"""Table maintenance to keep stored decisions complete and consistent."""
