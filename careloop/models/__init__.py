"""Predictive models and effect estimates that help a program prioritize its calls."""
