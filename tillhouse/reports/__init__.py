"""Reports for analysts and dashboards.

Unless documented otherwise, ``orders`` is the output of ``plans.orders.counted_orders`` (one row per
order, in its latest state, with its ``order_day``), and paid-order inputs are the paid subset of those rows.
"""
