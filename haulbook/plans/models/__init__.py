"""Models trained on the histories: expected charges, zones, load forecasts and usage profiles."""
