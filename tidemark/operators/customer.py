"""The flat current-customer dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scd2 import CUSTOMER_COLUMNS, open_versions

ADDRESS_COLUMNS = (
    "ca_street_name", "ca_suite_number", "ca_state", "ca_location_type", "ca_country", "ca_address_id",
    "ca_county", "ca_street_number", "ca_zip", "ca_city", "ca_gmt_offset",
)
DEMOGRAPHIC_COLUMNS = (
    "cd_dep_employed_count", "cd_dep_count", "cd_credit_rating", "cd_education_status",
    "cd_purchase_estimate", "cd_marital_status", "cd_dep_college_count", "cd_gender",
)
HOUSEHOLD_COLUMNS = ("hd_buy_potential", "hd_dep_count", "hd_vehicle_count", "hd_income_band_sk")
INCOME_COLUMNS = ("ib_lower_bound", "ib_upper_bound")
DIM_COLUMNS = (*CUSTOMER_COLUMNS, *ADDRESS_COLUMNS, *DEMOGRAPHIC_COLUMNS, *HOUSEHOLD_COLUMNS,
               *INCOME_COLUMNS, "start_date", "end_date")


def customer_dim(history: DataFrame, address: DataFrame, demographics: DataFrame,
                 household: DataFrame, income_band: DataFrame, columns: Sequence[str] = DIM_COLUMNS) -> DataFrame:
    """Open versions with address, demographic, household and income columns.

    Left lookups; a NULL or unmatched key leaves that lookup's columns NULL
    and keeps the customer. The income band hangs off the household. Values
    are copied unchanged. Lookups that give none of ``columns`` aren't read.
    """
    dim = open_versions(history)
    wanted = set(columns)
    if wanted & set(ADDRESS_COLUMNS):
        dim = dim.join(address.select(F.col("ca_address_sk").alias("c_current_addr_sk"), *ADDRESS_COLUMNS), "c_current_addr_sk", "left")
    if wanted & set(DEMOGRAPHIC_COLUMNS):
        dim = dim.join(demographics.select(F.col("cd_demo_sk").alias("c_current_cdemo_sk"), *DEMOGRAPHIC_COLUMNS), "c_current_cdemo_sk", "left")
    if wanted & {*HOUSEHOLD_COLUMNS, *INCOME_COLUMNS}:
        house = household.select(F.col("hd_demo_sk").alias("c_current_hdemo_sk"), *HOUSEHOLD_COLUMNS)
        if wanted & set(INCOME_COLUMNS):
            band = income_band.select(F.col("ib_income_band_sk").alias("hd_income_band_sk"), *INCOME_COLUMNS)
            house = house.join(band, "hd_income_band_sk", "left")
        dim = dim.join(house, "c_current_hdemo_sk", "left")
    return dim.select(*columns)
