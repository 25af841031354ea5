"""Generic DataFrame operators with no sales- or weather-specific logic."""
