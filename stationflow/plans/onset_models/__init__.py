"""Training, tuning and live scoring of the models that predict a stockout within 30 minutes."""
