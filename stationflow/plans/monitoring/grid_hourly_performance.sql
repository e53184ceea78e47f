SELECT * FROM hourly_losses WHERE outcome IN ('empty', 'full')
