"""Models fitted on sales and weather history."""
