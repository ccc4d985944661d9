"""Statistical traffic models: bot and anomaly detection, forecasts and malformed-line templates."""
