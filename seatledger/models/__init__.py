"""Forecasting and risk models trained on historical bookings."""
