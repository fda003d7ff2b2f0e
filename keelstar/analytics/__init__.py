"""Analytics on the star schema: approximate aggregates, forecasts, price elasticity and customer segmentation."""
