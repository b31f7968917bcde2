"""Binary decision trees that split on ``feature == category`` or ``feature >= threshold``."""
