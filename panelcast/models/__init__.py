"""Models for imputation, feature selection and forecasting."""
