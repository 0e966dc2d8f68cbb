"""Predictive models trained on the shop's historical data.

Models train only on data before a ``cutoff`` date. Where the actual outcome after the cutoff is
known, it is returned alongside the prediction, so every run also serves as a backtest.
"""
