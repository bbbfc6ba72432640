"""The star schema: SCD Type 2 customer and product dimensions, the date spine and the order-line fact table."""
