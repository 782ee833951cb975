"""Price, customer and demand models. Predictive models are evaluated on a time-based holdout."""
