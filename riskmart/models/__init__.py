"""Credit default models: preprocessing, fitting with MLlib, tuning, promotion, scoring and explanation."""
