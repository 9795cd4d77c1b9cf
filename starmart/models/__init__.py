"""Models trained on the marketplace's historical data.

Predictive models use a time-based split: they train only on data known before a cutoff, score
only later data, and return predictions alongside the actual outcomes.
"""
