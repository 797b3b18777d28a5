"""Models trained on the tables: forecasts, volatility surfaces, peer groups and anomalies."""
