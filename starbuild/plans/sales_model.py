"""The retail star model as configuration of the generic operators.

Ten SCD2 dimensions in load order (parents before children), the sales fact,
and the column rules (NOT NULL and length limits) of the target tables.
"""

from __future__ import annotations

import datetime as dt

from starbuild.operators.specs import DimensionSpec, ParentLink

COUNTRY = DimensionSpec(
    name="country",
    key="country_key",
    natural_key="country_name",
    members=(("country_name", "country"),),
    guard="country",
    max_length={"country_name": 100},
)
REGION = DimensionSpec(
    name="region",
    key="region_key",
    natural_key="region_name",
    members=(("region_name", "region"), ("country_name", "country")),
    guard="region",
    parent=ParentLink("country", "country_name", "country_key"),
    max_length={"region_name": 100},
)
STATE = DimensionSpec(
    name="state",
    key="state_key",
    natural_key="state_name",
    members=(("state_name", "state"), ("region_name", "region")),
    guard="state",
    parent=ParentLink("region", "region_name", "region_key"),
    max_length={"state_name": 100},
)
CITY = DimensionSpec(
    name="city",
    key="city_key",
    natural_key="postal_code",
    members=(("city_name", "city"), ("postal_code", "postal_code"), ("state_name", "state")),
    guard="city",
    attributes=("city_name",),
    parent=ParentLink("state", "state_name", "state_key"),
    max_length={"city_name": 100, "postal_code": 20},
)
CATEGORY = DimensionSpec(
    name="category",
    key="category_key",
    natural_key="category_name",
    members=(("category_name", "category"),),
    guard="category",
    max_length={"category_name": 100},
)
SUBCATEGORY = DimensionSpec(
    name="subcategory",
    key="subcategory_key",
    natural_key="subcategory_name",
    members=(("subcategory_name", "sub_category"), ("category_name", "category")),
    guard="sub_category",
    parent=ParentLink("category", "category_name", "category_key"),
    max_length={"subcategory_name": 100},
)
SEGMENT = DimensionSpec(
    name="segment",
    key="segment_key",
    natural_key="segment_name",
    members=(("segment_name", "segment"),),
    guard="segment",
    max_length={"segment_name": 100},
)
SHIP_MODE = DimensionSpec(
    name="ship_mode",
    key="ship_mode_key",
    natural_key="ship_mode",
    members=(("ship_mode", "ship_mode"),),
    guard="ship_mode",
    max_length={"ship_mode": 50},
)
PRODUCT = DimensionSpec(
    name="product",
    key="product_key",
    natural_key="product_id",
    members=(("product_id", "product_id"), ("product_name", "product_name"), ("subcategory_name", "sub_category")),
    guard="product_id",
    attributes=("product_name",),
    parent=ParentLink("subcategory", "subcategory_name", "subcategory_key"),
    max_length={"product_id": 50, "product_name": 300},
    not_null=("product_name",),
)
CUSTOMER = DimensionSpec(
    name="customer",
    key="customer_key",
    natural_key="customer_id",
    members=(("customer_id", "customer_id"), ("customer_name", "customer_name"), ("segment_name", "segment")),
    guard="customer_id",
    attributes=("customer_name",),
    parent=ParentLink("segment", "segment_name", "segment_key"),
    max_length={"customer_id": 50, "customer_name": 200},
    not_null=("customer_name",),
)

# Load order: every parent comes before its children.
DIMENSIONS = [COUNTRY, REGION, STATE, CITY, CATEGORY, SUBCATEGORY, SEGMENT, SHIP_MODE, PRODUCT, CUSTOMER]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}
FACT_TABLE = "fact_sales"
# Steps of one batch, in order; the last one is the fact upsert.
STEPS = [d.name for d in DIMENSIONS] + ["sales"]
TABLES = [d.name for d in DIMENSIONS] + [FACT_TABLE]

# Column rules of the fact table.
FACT_MAX_LENGTH = {"row_id": 50, "order_id": 50}
FACT_NOT_NULL = ("order_id", "sales", "quantity", "discount", "profit")

# The calendar is published with the model and covers the fact's date lookups.
CALENDAR_TABLE = "calendar"
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def parent_spec(spec: DimensionSpec) -> DimensionSpec | None:
    return DIMENSION_BY_NAME[spec.parent.dimension] if spec.parent is not None else None


def step_table(step: str) -> str:
    return FACT_TABLE if step == "sales" else step
