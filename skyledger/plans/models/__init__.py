"""Models for imputation, forecasting, clustering, series adjustment and gridded fields."""
