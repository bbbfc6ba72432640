-- The streamed dimension ends with the versions of the whole history.
SELECT * EXCLUDE (product_name, stock_quantity) FROM ${product_versions}
