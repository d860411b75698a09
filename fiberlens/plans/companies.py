"""One record for each real company, whatever way the sources spell its tax id."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiberlens.functions.keys import lenient_int, tax_id_problem
from fiberlens.functions.text import clean_tax_id
from fiberlens.plans.lookups import valid_line_products
from fiberlens.plans.oracle import NEWEST_PRODUCTS_PERIOD, RUN_MONTH, sql_int
from fiberlens.plans.quality import TAX_ID_CHECK_SUM
from fiberlens.rules import run_month
from fiberlens.sources.tables import Sources
from fiberlens.workspace import checkpoint_root

#: Sources of company ids, and their columns.
ID_COLUMNS = {
    "premises_register": "tax_id", "sales_portfolio": "tax_id", "product_holdings": "tax_id",
    "company_segments": "tax_id10", "legal_names": "tax_id10",
}


def stored_ids(sources: Sources) -> DataFrame:
    """Each distinct id of each source (table_name, spelling), its clean form tax_id, and
    whether that is a valid tax id. They are checkpointed, so that ids are cleaned and checked
    once, whatever is filtered by them."""
    checkpoint_root(sources.spark)
    parts = [
        sources[name].select(F.lit(name).alias("table_name"), F.col(column).alias("spelling")).where("spelling is not null").distinct()
        for name, column in ID_COLUMNS.items()
    ]
    cleaned = reduce(DataFrame.unionByName, parts).withColumn("tax_id", clean_tax_id("spelling"))
    return cleaned.withColumn("is_valid", F.isnotnull("tax_id") & tax_id_problem("tax_id").isNull()).checkpoint()


def company_master(sources: Sources, ids: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for each valid company of ``ids`` (from ``stored_ids``): in how many ways its id
    is spelt, its premises and newest lines, and its name, segment and account executive.
    Where sources give several values, the first in alphabetical order is taken.

    Every source is reduced to a row for each company before it is joined."""

    def known(rows: DataFrame, column: str, **values: Column) -> DataFrame:
        return rows.groupBy(clean_tax_id(column).alias("tax_id")).agg(*(v.alias(k) for k, v in values.items()))

    premises = sources.premises_register.select(
        "tax_id", F.struct(lenient_int("address_id").alias("address_id"), lenient_int("unit_id").alias("unit_id")).alias("premises")
    ).where("premises.address_id is not null and premises.unit_id is not null")
    segments = sources.company_segments.where(F.col("month") == F.lit(run_month(as_of)))
    companies = ids.where("is_valid").groupBy("tax_id").agg(F.countDistinct("spelling").alias("n_spellings"))
    for facts in (
        known(premises, "tax_id", n_premises=F.countDistinct("premises")),
        known(valid_line_products(sources.line_products), "holder_tax_id", n_lines=F.countDistinct("service_id")),
        known(sources.legal_names, "tax_id10", legal_name=F.min("legal_name")),
        known(segments, "tax_id10", segment=F.min("segment")),
        known(sources.sales_portfolio, "tax_id", account_executive=F.min("account_executive")),
    ):
        companies = companies.join(facts, "tax_id", "left")
    return companies.fillna(0, ["n_premises", "n_lines"])


# Expected-result SQL (DuckDB) for the query of this module.


def _sql_clean(x: str) -> str:
    return f"nullif(ltrim(upper(regexp_replace({x}, '[ .-]', '', 'g')), '0'), '')"


COMPANY_MASTER_SQL = f"""
WITH ids AS (
  {" UNION ".join(f"SELECT {column} AS spelling FROM {name}" for name, column in ID_COLUMNS.items())}
),
c AS (SELECT spelling, {_sql_clean('spelling')} AS tax_id FROM ids),
r AS (
  SELECT *, substr(tax_id, 1, length(tax_id) - 1) AS body, right(tax_id, 1) AS last,
         11 - ({TAX_ID_CHECK_SUM}) % 11 AS r
  FROM c WHERE regexp_full_match(tax_id, '[0-9]{{1,9}}[0-9K]')
),
companies AS (
  SELECT tax_id, count(DISTINCT spelling) AS n_spellings FROM r
  WHERE last = CASE r WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE CAST(r AS VARCHAR) END GROUP BY tax_id
),
p AS (
  SELECT tax_id, count(*) AS n FROM (
    SELECT DISTINCT {_sql_clean('tax_id')} AS tax_id, {sql_int('address_id')} AS a, {sql_int('unit_id')} AS u FROM premises_register
  ) WHERE a IS NOT NULL AND u IS NOT NULL GROUP BY tax_id
),
l AS (
  SELECT {_sql_clean('holder_tax_id')} AS tax_id, count(DISTINCT service_id) AS n
  FROM line_products WHERE period = {NEWEST_PRODUCTS_PERIOD} AND is_valid = 1 GROUP BY 1
),
n AS (SELECT {_sql_clean('tax_id10')} AS tax_id, min(legal_name) AS legal_name FROM legal_names GROUP BY 1),
s AS (SELECT {_sql_clean('tax_id10')} AS tax_id, min(segment) AS segment FROM company_segments WHERE month = {RUN_MONTH} GROUP BY 1),
o AS (SELECT {_sql_clean('tax_id')} AS tax_id, min(account_executive) AS account_executive FROM sales_portfolio GROUP BY 1)
SELECT tax_id, n_spellings, coalesce(p.n, 0) AS n_premises, coalesce(l.n, 0) AS n_lines, legal_name, segment, account_executive
FROM companies LEFT JOIN p USING (tax_id) LEFT JOIN l USING (tax_id) LEFT JOIN n USING (tax_id) LEFT JOIN s USING (tax_id) LEFT JOIN o USING (tax_id)
"""
