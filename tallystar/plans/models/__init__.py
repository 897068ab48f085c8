"""Statistical models of risk, customers and volume."""
