-- Other spellings of routes, with the route that each one means.
SELECT * FROM (VALUES ('6X', '6'), ('7X', '7'), ('FX', 'F'), ('SIR', 'SI'), ('SS', 'SI')) AS aliases(symbol, meaning)
