SELECT * FROM hourly_losses WHERE outcome IN ('bike', 'dock')
