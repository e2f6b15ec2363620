"""Analytics on the loaded charges: data quality, prices and hospitals."""
