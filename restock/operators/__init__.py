"""DataFrame -> DataFrame operators: cleaning, quality, fact, forecast, reports and analytics."""
