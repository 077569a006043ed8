"""Queries for the ledger of regulator filings: per-country ledgers, the combined ledger and its views."""

from pyspark.sql import DataFrame, SparkSession

from primaledger.jobs import ledger as jobs
from primaledger.ledger import regulators
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder


def gold_ar(spark: SparkSession, folder: str) -> DataFrame:
    """Map Argentine quarterly balances by line of business to the ledger schema."""
    return jobs.country_ledger(TableFolder(spark, folder), "AR")


def gold_cl(spark: SparkSession, folder: str) -> DataFrame:
    """Map Chilean quarterly statements to the ledger schema, using the company type as the line of business."""
    return jobs.country_ledger(TableFolder(spark, folder), "CL")


def gold_co(spark: SparkSession, folder: str) -> DataFrame:
    """Map Colombian monthly amounts by line of business to the ledger schema."""
    return jobs.country_ledger(TableFolder(spark, folder), "CO")


def gold_mx(spark: SparkSession, folder: str) -> DataFrame:
    """Map Mexican year-end income by level-1 line of business to the ledger schema."""
    return jobs.country_ledger(TableFolder(spark, folder), "MX")


def gold_pe(spark: SparkSession, folder: str) -> DataFrame:
    """Map Peruvian annual premiums by line of business to the ledger schema."""
    return jobs.country_ledger(TableFolder(spark, folder), "PE")


def gold_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the ledger for all five countries, with amounts as filed."""
    return jobs.publish_ledger(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def ledger_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's detail view for analysts: reportable rows, with amounts in millions and a period label."""
    target = Warehouse.scratch(spark)
    jobs.publish_ledger(TableFolder(spark, folder), target)
    return jobs.publish_detail(target).table


def ledger_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual ledger totals by company, line of business and account, with the periods each total covers."""
    return jobs.publish_annual(
        Warehouse.scratch(spark), jobs.build_combined_ledger(TableFolder(spark, folder))
    ).table


def gold_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise ledger coverage per country and year."""
    return regulators.summarise_coverage(
        jobs.build_combined_ledger(TableFolder(spark, folder))
    )
