"""Runnable jobs: each takes a session and the folder holding the source tables
(``<base>/<table>.parquet``) and returns a lazy DataFrame.

Jobs that depend on the calendar take ``as_of`` (the run date, default 2024-06-15);
the run month is the first day of its month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiberlens.plans import changes as ch
from fiberlens.plans import companies as cm
from fiberlens.plans import coverage as co
from fiberlens.plans import footprint as fp
from fiberlens.plans import groups as gr
from fiberlens.plans import history as hi
from fiberlens.plans import imputation as im
from fiberlens.plans import inventory as inv
from fiberlens.plans import lookups as lk
from fiberlens.plans import matching as ma
from fiberlens.plans import propensity as pr
from fiberlens.plans import publish as pub
from fiberlens.plans import quality as qa
from fiberlens.plans import reports as rp
from fiberlens.rules import Rules, as_date
from fiberlens.sources.tables import FOOTPRINT_SOURCES, Sources
from fiberlens.workspace import run_folder

DateLike = dt.date | str | None


def _src(spark: SparkSession, base: str | Sources) -> Sources:
    """``base`` is the folder of the sources, or the sources themselves."""
    return base if isinstance(base, Sources) else Sources(spark, base)


# ---------------------------------------------------------------------------------------
# Inventory


def latest_inventory_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the newest inventory snapshot, as stored."""
    return inv.latest_inventory_snapshot(_src(spark, base).terminations)


def typed_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Newest inventory snapshot with ids and coordinates typed leniently."""
    return inv.typed_inventory(_src(spark, base).terminations)


def network_inventory(spark: SparkSession, base: str, rules: Rules = Rules()) -> DataFrame:
    """Typed, deduplicated newest inventory."""
    return inv.network_inventory(_src(spark, base).terminations, rules)


def inventory_line_survivors(spark: SparkSession, base: str) -> DataFrame:
    """One newest-snapshot inventory row per occupied line id."""
    return inv.line_survivors(inv.typed_inventory(_src(spark, base).terminations))


def empty_termination_survivors(spark: SparkSession, base: str) -> DataFrame:
    """One empty termination per premises text key (colliding keys merge)."""
    return inv.empty_termination_survivors(inv.typed_inventory(_src(spark, base).terminations))


def empty_termination_survivors_composite(spark: SparkSession, base: str) -> DataFrame:
    """One empty termination per (address, unit) pair."""
    typed = inv.typed_inventory(_src(spark, base).terminations)
    return inv.empty_termination_survivors(typed, composite_key=True)


def termination_fiber_status(spark: SparkSession, base: str) -> DataFrame:
    """Fiber status of every newest termination under both line rules."""
    return lk.termination_fiber_status(_src(spark, base).terminations)


# ---------------------------------------------------------------------------------------
# Lookups


def registered_premises(spark: SparkSession, base: str) -> DataFrame:
    """Distinct typed premises with a registered company."""
    return lk.registered_premises(_src(spark, base).premises_register)


def premises_companies(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (padded tax id, premises) pairs of the register."""
    return lk.premises_companies(_src(spark, base).premises_register)


def tax_id_forms(spark: SparkSession, base: str) -> DataFrame:
    """Padded and display forms of every registered tax id."""
    return lk.tax_id_forms(_src(spark, base).premises_register)


def latest_period_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line product rows of the newest period, as stored."""
    return lk.latest_period_lines(_src(spark, base).line_products)


def valid_line_products(spark: SparkSession, base: str) -> DataFrame:
    """Valid product rows of the newest period."""
    return lk.valid_line_products(_src(spark, base).line_products)


def contracted_services(spark: SparkSession, base: str) -> DataFrame:
    """Product and speed sets per service, holder and holder segment."""
    return lk.contracted_services(_src(spark, base).line_products)


def run_month_rivals(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Rival presence rows of the run month; fails when the month is absent."""
    return lk.run_month_rivals(_src(spark, base).rival_presence, as_date(as_of))


def competitor_coverage(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Distinct run-month rival rows with unknown flags read as absent."""
    return lk.competitor_coverage(_src(spark, base).rival_presence, as_date(as_of))


def address_free_month(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Free-month eligibility per distinct run-month rival row."""
    return lk.address_free_month(_src(spark, base).rival_presence, as_date(as_of))


def rollout_projects(spark: SparkSession, base: str) -> DataFrame:
    """Build status and release date per project row."""
    return lk.rollout_projects(_src(spark, base).build_projects)


def project_release_weeks(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Weeks since release at the run date per project row."""
    return lk.project_release_weeks(_src(spark, base).build_projects, as_date(as_of))


def run_month_segments(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Run-month company segments as stored."""
    return lk.run_month_segments(_src(spark, base).company_segments, as_date(as_of))


def target_segment_companies(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Run-month companies in a targeted segment."""
    return lk.target_segment_companies(_src(spark, base).company_segments, as_date(as_of))


def company_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct legal names per padded tax id."""
    return lk.company_names(_src(spark, base).legal_names)


def sales_owners(spark: SparkSession, base: str) -> DataFrame:
    """Sales ownership per padded tax id, one row per portfolio row."""
    return lk.sales_owners(_src(spark, base).sales_portfolio)


def holdings_by_company(spark: SparkSession, base: str) -> DataFrame:
    """Newest-period product counts per padded tax id."""
    return lk.holdings_by_company(_src(spark, base).product_holdings)


# ---------------------------------------------------------------------------------------
# Footprint


def smb_premises(spark: SparkSession, base: str, as_of: DateLike = None, rules: Rules = Rules()) -> DataFrame:
    """Targeted companies at premises of the deduplicated inventory."""
    s = _src(spark, base)
    return fp.smb_premises(s.terminations, s.premises_register, s.company_segments, as_date(as_of), rules)


def _smb(s: Sources, as_of: DateLike, rules: Rules = Rules()) -> DataFrame:
    return fp.smb_rows(s.terminations, s.premises_register, s.company_segments, as_date(as_of), rules)


def smb_sales_owners(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Sales owners of each prospect company."""
    s = _src(spark, base)
    return fp.smb_sales_owners(_smb(s, as_of), s.sales_portfolio)


def smb_holdings(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Newest-period holdings of each prospect company."""
    s = _src(spark, base)
    return fp.smb_holdings(_smb(s, as_of), s.product_holdings)


def footprint_line_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows with the valid contracts of their lines."""
    s = _src(spark, base)
    return fp.footprint_line_contracts(inv.network_inventory(s.terminations), s.line_products)


def footprint_competition(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Inventory rows with rival flags and the free-month flag."""
    s = _src(spark, base)
    return fp.footprint_competition(inv.network_inventory(s.terminations), s.rival_presence, as_date(as_of))


def footprint_rollout(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Inventory rows with rollout status and release age."""
    s = _src(spark, base)
    return fp.footprint_rollout(inv.network_inventory(s.terminations), s.build_projects, as_date(as_of))


def premises_commercial_flag(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows flagged commercial."""
    s = _src(spark, base)
    return fp.premises_commercial_flag(inv.network_inventory(s.terminations), s.premises_register, s.line_products)


def inventory_at_registered_premises(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows at registered premises."""
    s = _src(spark, base)
    return fp.inventory_at_registered_premises(inv.network_inventory(s.terminations), s.premises_register)


def daily_fiber_footprint(
    spark: SparkSession, base: str, as_of: DateLike = None, rules: Rules = Rules()
) -> DataFrame:
    """The daily footprint of small and medium businesses (48 columns)."""
    s = _src(spark, base)
    s.check_all()
    return fp.fiber_footprint(
        s.terminations, s.premises_register, s.line_products, s.rival_presence, s.build_projects,
        s.company_segments, s.legal_names, s.sales_portfolio, s.product_holdings,
        as_date(as_of), rules,
    )


# ---------------------------------------------------------------------------------------
# Reports


def prospects_by_district_segment(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospect companies and premises per district and segment."""
    return rp.prospects_by_district_segment(_smb(_src(spark, base), as_of))


def free_month_prospects(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospects at addresses qualifying for the free month."""
    s = _src(spark, base)
    return rp.free_month_prospects(_smb(s, as_of), s.rival_presence, as_date(as_of))


def office_fiber_availability(spark: SparkSession, base: str) -> DataFrame:
    """Per central office availability counts of the newest snapshot."""
    return rp.office_fiber_availability(_src(spark, base).terminations)


def executive_prospect_load(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospect companies per account executive."""
    s = _src(spark, base)
    return rp.executive_prospect_load(_smb(s, as_of), s.sales_portfolio)


def unowned_prospects(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospects without a sales portfolio row."""
    s = _src(spark, base)
    return rp.unowned_prospects(_smb(s, as_of), s.sales_portfolio)


def competitor_share_by_district(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Per district, addresses facing rivals and qualifying for the free month."""
    s = _src(spark, base)
    return rp.competitor_share_by_district(inv.network_inventory(s.terminations), s.rival_presence, as_date(as_of))


def rollout_age_distribution(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Inventory rows per rollout status and weeks since release."""
    s = _src(spark, base)
    return rp.rollout_age_distribution(inv.network_inventory(s.terminations), s.build_projects, as_date(as_of))


def holdings_by_segment(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Per target segment, prospects with holdings and summed counts."""
    s = _src(spark, base)
    return rp.holdings_by_segment(_smb(s, as_of), s.product_holdings)


def fiber_upsell_targets(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospects without fiber at premises with a vacant empty termination."""
    s = _src(spark, base)
    return rp.fiber_upsell_targets(_smb(s, as_of), s.product_holdings)


def top_holders_by_lines(spark: SparkSession, base: str) -> DataFrame:
    """The twenty holders with most occupied lines carrying valid products."""
    s = _src(spark, base)
    return rp.top_holders_by_lines(s.terminations, s.line_products)


def company_footprint_summary(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Per prospect company: premises, lines and empty terminations."""
    return rp.company_footprint_summary(_smb(_src(spark, base), as_of))


def footprint_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows per district and status (empty line means no line)."""
    return rp.footprint_status_counts(inv.network_inventory(_src(spark, base).terminations))


def upcoming_releases(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Projects releasing after the run date with the inventory rows they cover."""
    s = _src(spark, base)
    return rp.upcoming_releases(s.build_projects, inv.network_inventory(s.terminations), as_date(as_of))


def multi_company_premises(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Premises with at least k registered companies."""
    return rp.multi_company_premises(_src(spark, base).premises_register, k)


def speed_mix_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Service lines per holder segment and download speed."""
    return rp.speed_mix_by_segment(_src(spark, base).line_products)


def approx_lines_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct occupied lines per district."""
    return rp.approx_lines_by_district(_src(spark, base).terminations)


def approx_free_ports_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate free-port median and 90th percentile per central office."""
    return rp.approx_free_ports_quantiles(_src(spark, base).terminations)


# ---------------------------------------------------------------------------------------
# Input checks


def source_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs and blanks per source table and column."""
    s = _src(spark, base)
    s.check_all()
    return qa.source_quality_report({name: s[name] for name in FOOTPRINT_SOURCES})


def inventory_cast_rejects(
    spark: SparkSession, base: str, quarantine: str | None = None, as_of: DateLike = None
) -> DataFrame:
    """Newest inventory rows whose ids or coordinates do not type. They are written to
    the run date's partition of the quarantine table (by default a new folder under the
    session's checkpoint directory) and read back from it."""
    rejects = qa.inventory_cast_rejects(_src(spark, base).terminations)
    target = quarantine or run_folder(spark, "inventory-quarantine")
    path = qa.write_quarantine(rejects, target, as_date(as_of))
    return spark.read.parquet(path)


def invalid_tax_ids(spark: SparkSession, base: str) -> DataFrame:
    """Malformed or wrongly checked tax ids per source table."""
    s = _src(spark, base)
    return qa.invalid_tax_ids({name: s[name] for name in FOOTPRINT_SOURCES})


def conflicting_lookup_keys(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Lookup keys with more than one distinct row."""
    s = _src(spark, base)
    return qa.conflicting_lookup_keys(
        s.rival_presence, s.build_projects, s.company_segments, s.legal_names, s.sales_portfolio,
        s.product_holdings, as_date(as_of),
    )


def late_loaded_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows and late rows per inventory snapshot and line-products period."""
    s = _src(spark, base)
    return qa.late_loaded_rows(s.terminations, s.line_products)


def unmatched_lines(spark: SparkSession, base: str) -> DataFrame:
    """Occupied lines without a valid newest-period product."""
    s = _src(spark, base)
    return qa.unmatched_lines(s.terminations, s.line_products)


def orphan_projects(spark: SparkSession, base: str) -> DataFrame:
    """Inventory project ids without a build project row."""
    s = _src(spark, base)
    return qa.orphan_projects(s.terminations, s.build_projects)


def holder_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose holder is not registered at the line's premises."""
    s = _src(spark, base)
    return qa.holder_mismatch(inv.network_inventory(s.terminations), s.premises_register, s.line_products)


def premises_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Empty-termination premises whose text keys collide."""
    return qa.premises_key_collisions(_src(spark, base).terminations)


def duplicate_line_terminations(spark: SparkSession, base: str) -> DataFrame:
    """Line ids on more than one newest-snapshot row."""
    return qa.duplicate_line_terminations(_src(spark, base).terminations)


# ---------------------------------------------------------------------------------------
# Changes between snapshots


def snapshot_line_changes(spark: SparkSession, base: str) -> DataFrame:
    """Lines added or removed between the two latest inventory snapshots."""
    return ch.snapshot_line_changes(_src(spark, base).terminations)


def segment_changes(spark: SparkSession, base: str) -> DataFrame:
    """Companies whose segments differ between the two latest months."""
    return ch.segment_changes(_src(spark, base).company_segments)


def holdings_period_change(spark: SparkSession, base: str) -> DataFrame:
    """Change of each product count between the two latest holdings periods."""
    return ch.holdings_period_change(_src(spark, base).product_holdings)


def churned_services(spark: SparkSession, base: str) -> DataFrame:
    """Lines valid in the previous period but not in the newest."""
    return ch.churned_services(_src(spark, base).line_products)


def rival_presence_changes(spark: SparkSession, base: str) -> DataFrame:
    """Addresses where rivals appeared or disappeared."""
    return ch.rival_presence_changes(_src(spark, base).rival_presence)


def prospect_changes(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospect premises added to or removed from the footprint between the two latest
    inventory snapshots."""
    s = _src(spark, base)
    return ch.prospect_changes(s.terminations, s.premises_register, s.company_segments, as_date(as_of))


def sellable_vacancy_by_district(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Vacant capacity at released projects per district."""
    s = _src(spark, base)
    return rp.sellable_vacancy_by_district(inv.network_inventory(s.terminations), s.build_projects, as_date(as_of))


def rival_entry_by_district(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Inventory addresses per district where each rival appeared in the run month."""
    s = _src(spark, base)
    return ch.rival_entry_by_district(inv.network_inventory(s.terminations), s.rival_presence, as_date(as_of))


def current_contracts_upsert(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Apply each period's valid product sets to the current contracts table (by
    default a new table under the session's checkpoint directory) and return it."""
    target = location or run_folder(spark, "current-contracts")
    return ch.current_contracts_upsert(spark, _src(spark, base).line_products, target)


# ---------------------------------------------------------------------------------------
# History


def line_validity_periods(spark: SparkSession, base: str) -> DataFrame:
    """From when to when each service line was at which premises."""
    return hi.line_validity_periods(_src(spark, base).terminations)


def contracts_at_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """What each occupied line had under contract at every inventory snapshot."""
    s = _src(spark, base)
    return hi.contracts_at_snapshot(s.terminations, s.line_products)


# ---------------------------------------------------------------------------------------
# Coverage


def nearest_free_port(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """The nearest free port of each prospect premises that has none."""
    s = _src(spark, base)
    return co.nearest_free_port(s.terminations, s.premises_register, s.company_segments, as_date(as_of))


def uncovered_companies_by_district(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Small and medium companies at addresses outside the network, per district."""
    s = _src(spark, base)
    return co.uncovered_companies_by_district(s.terminations, s.premises_register, s.company_segments, as_date(as_of))


def next_build_addresses(spark: SparkSession, base: str, as_of: DateLike = None, k: int = 100) -> DataFrame:
    """The ``k`` addresses outside the network that reach the most companies, best first."""
    s = _src(spark, base)
    return co.next_build_addresses(s.terminations, s.premises_register, s.company_segments, as_date(as_of), k)


# ---------------------------------------------------------------------------------------
# Matching


def missed_prospects(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Prospects that the footprint lacks because an id or segment is spelt differently."""
    s = _src(spark, base)
    return ma.missed_prospects(s.terminations, s.premises_register, s.company_segments, as_date(as_of))


def holder_segment_disagreement(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Lines whose holder's segment differs from that of a company at their premises."""
    s = _src(spark, base)
    return ma.holder_segment_disagreement(s.terminations, s.premises_register, s.line_products, s.company_segments, as_date(as_of))


def similar_company_names(spark: SparkSession, base: str, similarity: float = 0.8) -> DataFrame:
    """Legal names that are nearly the same under different tax ids."""
    return ma.similar_company_names(_src(spark, base).legal_names, similarity)


def company_master(spark: SparkSession, base: str, rejects: str | None = None, as_of: DateLike = None) -> DataFrame:
    """One record for each company with a valid tax id, however it is spelt. Ids that aren't
    valid are stored in the folder ``rejects`` (by default a new one under the session's
    checkpoint directory) with their source table."""
    sources = _src(spark, base)
    ids = cm.stored_ids(sources)
    ids.where("not is_valid").select("table_name", F.col("spelling").alias("tax_id")).write.mode("overwrite").parquet(
        rejects or run_folder(spark, "company-rejects")
    )
    return cm.company_master(sources, ids, as_date(as_of))


# ---------------------------------------------------------------------------------------
# Company groups


def company_premises_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Companies grouped through shared registered premises."""
    return gr.company_premises_clusters(_src(spark, base).premises_register)


def corporate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Companies grouped through subsidiary-parent links."""
    return gr.corporate_groups(_src(spark, base).sales_portfolio)


# ---------------------------------------------------------------------------------------
# Publishing


def write_day_partition(
    spark: SparkSession, base: str, target: str | None = None, as_of: DateLike = None
) -> DataFrame:
    """Write the run date's footprint under ``target`` (by default a new folder under
    the session's checkpoint directory) as year=/month=/day= Parquet, replacing only
    that day, and return the rows read back from the day folder."""
    day = as_date(as_of)
    location = target or run_folder(spark, "footprint")
    pub.write_daily_snapshot(daily_fiber_footprint(spark, base, day), location, day)
    return pub.read_day(spark, location, day)


def register_footprint_table(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    table: str | None = None,
    as_of: DateLike = None,
) -> DataFrame:
    """Store the run date's footprint, drop and recreate the partitioned catalog table
    over the footprint folders, make every stored day visible, and return the table."""
    day = as_date(as_of)
    location = target or run_folder(spark, "footprint")
    name = table or "footprint_" + location.rstrip("/").rsplit("-", 1)[-1]
    pub.write_daily_snapshot(daily_fiber_footprint(spark, base, day), location, day)
    pub.register_external_table(spark, name, fp.FOOTPRINT_SCHEMA, location)
    pub.recover_partitions(spark, name)
    return spark.table(name)


def publish_footprint_day(
    spark: SparkSession,
    base: str,
    target: str | None = None,
    table: str | None = None,
    jdbc_options: dict[str, str] | None = None,
    jdbc_table: str | None = None,
    as_of: DateLike = None,
    truncate_sql: str | None = None,
) -> DataFrame:
    """The whole daily run: check the sources, build the footprint once, publish it to
    the day folder, the catalog table and (when connection options are given) the
    database table, and report the rows read back from each store."""
    day = as_date(as_of)
    location = target or run_folder(spark, "footprint")
    name = table or "footprint_" + location.rstrip("/").rsplit("-", 1)[-1]
    footprint = daily_fiber_footprint(spark, base, day)
    return pub.publish_footprint(
        spark, footprint, fp.FOOTPRINT_SCHEMA, location, name, jdbc_options, jdbc_table, day,
        truncate_sql=truncate_sql,
    )


def backfill_footprint_days(
    spark: SparkSession, base: str | Sources, target: str | None = None, table: str | None = None, days: list[dt.date] | None = None
) -> DataFrame:
    """Store the footprint of every inventory snapshot as it stood that day (or of ``days``),
    each in its own folder under ``target``, make them visible in the catalog table, and
    report what each day holds.

    A day that is already stored stays as it is, so a run that was stopped goes on with the
    day it was at. Days that lack a monthly source aren't stored and show NULL."""
    sources = _src(spark, base)
    location = target or run_folder(spark, "footprint")
    name = table or "footprint_" + location.rstrip("/").rsplit("-", 1)[-1]
    stored = {}
    for day in days or hi.snapshot_days(sources.terminations):
        stored[day] = hi.is_stored(spark, location, day)
        if not stored[day] and (then := hi.sources_as_of(sources, day)):
            pub.write_daily_snapshot(daily_fiber_footprint(spark, then, day), location, day)
            stored[day] = True
    if any(stored.values()):
        pub.register_external_table(spark, name, fp.FOOTPRINT_SCHEMA, location)
        pub.recover_partitions(spark, name)
    return hi.stored_day_counts(spark, location, stored)


def late_footprint_corrections(
    spark: SparkSession, base: str | Sources, target: str | None = None, as_of: DateLike = None
) -> DataFrame:
    """Publish the run date's footprint as it was known that day, replace it with the one that
    counts the inventory and contract rows that landed later, and return the rows that this
    added and removed.

    Both footprints and their differences are stored before the day is replaced, so a run that
    was stopped can start again from the sources."""
    day, location, work = as_date(as_of), target or run_folder(spark, "footprint"), run_folder(spark, "corrections")
    known, late = hi.sources_before_and_after_late_rows(_src(spark, base), day)
    daily_fiber_footprint(spark, late, day).write.parquet(f"{work}/corrected")
    corrected = spark.read.parquet(f"{work}/corrected")
    pub.write_daily_snapshot(daily_fiber_footprint(spark, known, day), location, day)
    hi.changed_rows(pub.read_day(spark, location, day), corrected).write.parquet(f"{work}/changes")
    pub.write_daily_snapshot(corrected, location, day)
    return spark.read.parquet(f"{work}/changes")


# ---------------------------------------------------------------------------------------
# Segment prediction


def segment_imputation(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Predicted segment of registered companies with holdings but no run-month segment."""
    s = _src(spark, base)
    return im.segment_imputation(s.premises_register, s.company_segments, s.product_holdings, as_date(as_of))


def segment_model_quality(spark: SparkSession, base: str, as_of: DateLike = None) -> DataFrame:
    """Held-out accuracy of the segment model against the most-frequent-label baseline."""
    s = _src(spark, base)
    return im.holdout_evaluation(s.product_holdings, s.company_segments, as_date(as_of))


def fiber_propensity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each company is to have fiber, judged by its other products."""
    return pr.fiber_propensity(_src(spark, base).product_holdings)
