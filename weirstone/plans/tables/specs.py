"""Schemas and constraints for the banking, staffing and wide-column tables."""

from weirstone.operators.constraints import ColumnSpec, TableSpec


def _spec_with_first_column_key(*columns: ColumnSpec) -> TableSpec:
    return TableSpec(columns, primary_key=(columns[0].name,))


def _id_column(name: str, data_type: str = "bigint") -> ColumnSpec:
    return ColumnSpec(name, data_type, required=True)


CUSTOMER_SPEC = _spec_with_first_column_key(
    ColumnSpec("customer_id", required=True, max_length=36),
    ColumnSpec("name", required=True),
    ColumnSpec("location", required=True),
)

BANKING_SPECS = {
    "portfolio": _spec_with_first_column_key(
        _id_column("portfolio_id"),
        ColumnSpec("name"),
        ColumnSpec("short_name"),
        ColumnSpec("portfolio_info"),
    ),
    "category": _spec_with_first_column_key(
        _id_column("category_id"),
        _id_column("portfolio_id"),
        ColumnSpec("category_name"),
        ColumnSpec("portfolio_info"),
    ),
    "product": _spec_with_first_column_key(
        _id_column("product_id"),
        _id_column("category_id"),
        _id_column("portfolio_id"),
        ColumnSpec("product_name"),
        ColumnSpec("product_asset_code", max_length=25),
        ColumnSpec("product_class", max_length=25),
    ),
}
MARKETING_BUDGET = ColumnSpec("marketing_budget", "bigint")

STAFFING_SPECS = {
    "regions": _spec_with_first_column_key(
        _id_column("region_id"), ColumnSpec("region_name", max_length=25)
    ),
    "countries": _spec_with_first_column_key(
        ColumnSpec("country_id", required=True, max_length=2),
        ColumnSpec("country_name", max_length=40),
        ColumnSpec("region_id", "bigint"),
    ),
    "departments": _spec_with_first_column_key(
        _id_column("department_id", "smallint"),
        ColumnSpec("department_name", max_length=30),
        ColumnSpec("manager_id", "int"),
        ColumnSpec("location_id", "smallint"),
    ),
}

USER_PROFILE_SPEC = TableSpec(
    (
        ColumnSpec("age", "smallint", required=True),
        ColumnSpec("city", required=True, max_length=40),
        ColumnSpec("state", required=True, max_length=25),
        ColumnSpec("traffic_source", max_length=25),
    )
)

# The column families of each wide-column table.
COLUMN_FAMILIES = {
    "SessionHistory": ("Engagements", "Sales"),
    "PersonalizedProducts": ("Recommendations",),
}
