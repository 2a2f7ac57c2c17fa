"""The six standard reports and the dashboard views derived from them."""
