-- uses: risk_distribution
SELECT * FROM risk_distribution
