"""Composed jobs: the planning cycle and the chart, dashboard and ad-hoc queries."""
