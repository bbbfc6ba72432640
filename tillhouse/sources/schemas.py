"""Schemas of the tables that a source folder may contain, each stored as ``NAME.parquet``."""

_LOAD_COLUMNS = """
    _delta_type string, _batch_id string, _batch_date timestamp,
    load_type string, _loaded_at timestamp, _source_file string, _source_row bigint
"""

SOURCE_SCHEMAS = {
    "inbox_files": """
        file_id bigint, bucket_name string, filename string, arrived_at timestamp,
        size_bytes bigint, content binary
    """,
    "upload_events": "message_id bigint, publish_time timestamp, payload string",
    "column_contracts": """
        contract_version int, entity_type string, ordinal int, column_name string,
        data_type string, is_nullable boolean, is_delta boolean
    """,
    "validated_files": "source_file string, validated_at timestamp, content string",
    "customer_history": f"""
        customer_id string, first_name string, last_name string, email string, phone string,
        date_of_birth date, gender string, registration_date timestamp, country string, city string,
        acquisition_channel string, customer_tier string, is_email_subscribed boolean,
        is_sms_subscribed boolean, preferred_device string, preferred_category string,
        loyalty_points bigint, account_status string, last_login_date timestamp,
        referral_source_id string, marketing_segment string, {_LOAD_COLUMNS}
    """,
    "product_history": f"""
        product_id string, sku string, product_name string, category string, subcategory string,
        brand string, unit_cost double, unit_price double, discount_eligible boolean,
        stock_quantity bigint, weight_kg double, supplier_id string, is_active boolean,
        created_date date, last_updated_date date, average_rating double, review_count bigint,
        return_rate double, tags string, {_LOAD_COLUMNS}
    """,
    "order_history": f"""
        order_id string, customer_id string, order_date timestamp, order_status string,
        payment_method string, payment_status string, shipping_address_country string,
        shipping_address_city string, shipping_method string, shipping_cost double, subtotal double,
        discount_code string, discount_amount double, tax_amount double, total_amount double,
        session_id string, device_type string, acquisition_channel_at_order string,
        coupon_used boolean, is_first_order boolean, fulfillment_center string,
        estimated_delivery_date date, actual_delivery_date date, {_LOAD_COLUMNS}
    """,
    "order_item_history": f"""
        order_item_id string, order_id string, product_id string, quantity bigint,
        unit_price_at_purchase double, discount_applied double, line_total double,
        is_returned boolean, return_reason string, return_date date, {_LOAD_COLUMNS}
    """,
    "validation_log": """
        validation_id string, task_id string, bucket_name string, filename string,
        entity_type string, load_type string, batch_id string, validation_timestamp timestamp,
        validation_status string, failed_check string, expected_value string, actual_value string,
        error_message string, file_size_bytes bigint, processing_time_ms bigint
    """,
    "routing_log": """
        validation_id string, task_id string, routed_at timestamp, source_path string,
        destination_path string, routing_type string, success boolean, duration_ms bigint,
        error_message string
    """,
    "ingestion_log": """
        run_id bigint, job_name string, entity_type string, load_type string, validation_id string,
        source_file string, rows_processed bigint, bytes_processed bigint, duration_seconds double,
        status string, started_at timestamp, completed_at timestamp, error_message string
    """,
    "quality_failures": """
        assertion_id bigint, assertion_name string, entity_type string, failed_row_count bigint,
        total_row_count bigint, sample_failing_values string, execution_time timestamp, run_id bigint
    """,
}
