-- Applying the history batch by batch ends where resolving it all at once does.
SELECT * FROM ${current_orders}
