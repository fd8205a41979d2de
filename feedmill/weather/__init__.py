"""Weather forecasts by location, with hourly and daily models and analyses."""
