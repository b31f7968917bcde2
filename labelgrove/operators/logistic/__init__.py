"""Binary logistic regression on one-hot encoded categorical features and raw numeric features.

A model is a weight table with ``model_id``, ``feature``, ``category`` and ``weight``. The intercept uses the feature
name ``intercept``. The category is an empty string for the intercept and for numeric features.
"""
