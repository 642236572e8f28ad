"""Linear and logistic regression on customer profiles, with model evaluation tables."""
