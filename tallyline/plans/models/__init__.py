"""Forecasting and scoring models. Each trains only on earlier data and returns actuals alongside its predictions."""
