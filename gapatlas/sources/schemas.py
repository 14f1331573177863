"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "outlets": _build_schema(
        account_id=STRING,
        account_name=STRING,
        brand=STRING,
        customer_name=STRING,
        brand_id=STRING,
        acquirer=STRING,
        data_source=STRING,
        uid=STRING,
        country=STRING,
        city=STRING,
        store=STRING,
        address=STRING,
        account_vertical=STRING,
        new_vertical=STRING,
        opportunity_id=STRING,
        dcc_provider=STRING,
        loaded_at=TIMESTAMP,
    ),
    "outlet_revenue": _build_schema(
        uid=STRING,
        brand=STRING,
        country=STRING,
        product=STRING,
        datemonth=DATE,
        total_revenue=MONEY,
        count_transactions=LONG,
        loaded_at=TIMESTAMP,
    ),
    "payment_volumes": _build_schema(
        feed=STRING,
        location_no=STRING,
        terminal_type_name=STRING,
        transaction_month=STRING,
        is_dcc=BOOLEAN,
        is_dcc_eligible=BOOLEAN,
        is_dcc_offered=BOOLEAN,
        merchant_id=STRING,
        transaction_date=DATE,
        dcc_eligible_amount=MONEY,
        dcc_amount=MONEY,
        country=STRING,
        direct_vs_indirect=STRING,
        amount=MONEY,
        txn_count=LONG,
    ),
    "store_master": _build_schema(
        store_ref=STRING,
        feed=STRING,
        country=STRING,
        merchant_id=STRING,
        address1=STRING,
        address2=STRING,
        post_code=STRING,
        city=STRING,
        country_code=STRING,
        operating_environment=STRING,
        is_dcc=BOOLEAN,
        is_web_pay=BOOLEAN,
        industry_name=STRING,
        last_transaction_date=DATE,
        date_installation=DATE,
        brand=STRING,
        store=STRING,
        customer_name=STRING,
    ),
    "crm_accounts": _build_schema(
        account_id=STRING,
        website=STRING,
        website_domain=STRING,
        website_origin=STRING,
        opportunities=ArrayType(
            _build_schema(
                opportunity_id=STRING,
                stage_name=STRING,
                is_closed=BOOLEAN,
                is_won=BOOLEAN,
            )
        ),
    ),
    "franchisees": _build_schema(
        entry_id=LONG,
        merchant=STRING,
        country=STRING,
        operator_name=STRING,
        operator_role=STRING,
        existing_relationship=BOOLEAN,
        evidence=STRING,
        source_name=STRING,
        source_url=STRING,
        as_of_period=STRING,
    ),
    "evidence_candidates": _build_schema(
        candidate_id=LONG,
        batch_id=LONG,
        kind=STRING,
        submitted_at=TIMESTAMP,
        merchant=STRING,
        country=STRING,
        external_units=STRING,
        granularity=STRING,
        source_id=STRING,
        unit_type=STRING,
        brand_total_units=STRING,
        brand_total_countries=STRING,
        operating_model=STRING,
        operator_name=STRING,
        operator_role=STRING,
        existing_relationship=STRING,
        evidence=STRING,
        source_name=STRING,
        source_url=STRING,
        as_of_period=STRING,
        source_tier=STRING,
    ),
    "locator_pages": _build_schema(
        capture_id=LONG,
        merchant=STRING,
        source_id=STRING,
        url=STRING,
        scrape_method=STRING,
        fetched_at=TIMESTAMP,
        http_status=IntegerType(),
        body=STRING,
        source_tier=STRING,
    ),
    "brand_rules": _build_schema(
        merchant=STRING,
        vertical=STRING,
        rule_type=STRING,
        match_mode=STRING,
        pattern=STRING,
        country_scope=STRING,
        notes=STRING,
    ),
    "country_regions": _build_schema(
        country=STRING,
        iso2=STRING,
        region=STRING,
        tax_refund=BOOLEAN,
        aliases=ArrayType(STRING),
    ),
    "country_units": _build_schema(
        entry_id=LONG,
        merchant=STRING,
        country=STRING,
        external_units=LONG,
        granularity=STRING,
        source_id=STRING,
        source_name=STRING,
        source_url=STRING,
        as_of_period=STRING,
        source_tier=STRING,
    ),
    "brand_totals": _build_schema(
        merchant=STRING,
        unit_type=STRING,
        brand_total_units=LONG,
        brand_total_countries=LONG,
        operating_model=STRING,
        source_name=STRING,
        source_url=STRING,
        as_of_period=STRING,
        source_tier=STRING,
    ),
}
