"""Song-sales tables: a wide table of track sales and a nested table of track buyers.

Inputs use music-store names:

* ``tracks``: TrackId, Name, AlbumTitle, ArtistName, GenreName, MediaName, UnitPrice
* ``lines`` (invoice lines): InvoiceId, InvoiceLineId, TrackId, Quantity, LinePrice
* ``invoices``: InvoiceId, CustomerId
* ``customers``: CustomerId, CustomerName, Company

Tracks are numbered within their album *before* the fan-out join to the sales, so the
window sees one row per track. Invoices are joined to customers before the many lines meet
them, on the invoice key alone; the track side then meets the lines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_text, title_text
from lakeshore.operators import sequence
from lakeshore.sources.csv_files import write_csv

WIDE_COLUMNS = [
    "IdCancion",
    "NombreAlbum",
    "NumeroPista",
    "NombreCancion",
    "Interprete",
    "GeneroMusical",
    "TipoMedio",
    "NombreCompletoCliente",
    "Empresa",
    "NumeroFactura",
    "NumeroLineaFactura",
    "PrecioUnitario",
    "Cantidad",
]


def _sales(lines: DataFrame, invoices: DataFrame, customers: DataFrame, title_names: bool = False) -> DataFrame:
    inv = invoices.select(F.col("InvoiceId").alias("__inv"), F.col("CustomerId").alias("__cust"))
    # Names are cleaned once per customer, before the customers meet their many lines.
    name = title_text(strip_text("CustomerName")) if title_names else F.col("CustomerName")
    cust = customers.select(F.col("CustomerId").alias("__cid"), name.alias("__cname"), F.col("Company").alias("__company"))
    # Invoices meet their customers first, so that the lines are shuffled once for both.
    known = inv.join(cust, F.col("__cust") == F.col("__cid"), "left").select("__inv", "__cname", "__company")
    return lines.join(known, F.col("InvoiceId") == F.col("__inv"), "left").drop("__inv")


def sales_wide_table(tracks: DataFrame, lines: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per track and invoice line; tracks never sold keep one row.

    Text is stripped of outer white space, album names upper-cased, track, artist and
    customer names title-cased, and a missing company becomes 'N/A' (also for unsold tracks).
    """
    t = tracks.select(
        F.col("TrackId").alias("IdCancion"),
        F.upper(strip_text("AlbumTitle")).alias("NombreAlbum"),
        title_text(strip_text("Name")).alias("NombreCancion"),
        title_text(strip_text("ArtistName")).alias("Interprete"),
        strip_text("GenreName").alias("GeneroMusical"),
        strip_text("MediaName").alias("TipoMedio"),
        F.col("UnitPrice").cast("double").alias("PrecioUnitario"),
    )
    # Few albums may hold most tracks, more than one task can take.
    t = sequence.number_in_large_groups(t, ["NombreAlbum"], ["IdCancion"], "NumeroPista")
    s = _sales(lines, invoices, customers, title_names=True).select(
        F.col("TrackId").alias("__track"),
        F.col("InvoiceId").alias("NumeroFactura"),
        F.col("InvoiceLineId").alias("NumeroLineaFactura"),
        F.col("Quantity").cast("long").alias("Cantidad"),
        F.col("__cname").alias("NombreCompletoCliente"),
        strip_text("__company").alias("__company"),
    )
    wide = t.join(s, F.col("IdCancion") == F.col("__track"), "left").withColumn(
        "Empresa", F.coalesce(F.col("__company"), F.lit("N/A"))
    )
    return wide.select(
        "IdCancion",
        "NombreAlbum",
        F.col("NumeroPista").cast("int"),
        "NombreCancion",
        "Interprete",
        F.col("GeneroMusical").cast("string"),
        F.col("TipoMedio").cast("string"),
        "NombreCompletoCliente",
        "Empresa",
        "NumeroFactura",
        F.col("NumeroLineaFactura").cast("int"),
        "PrecioUnitario",
        "Cantidad",
    )


def write_sales_wide_table(wide: DataFrame, path: str) -> None:
    """Write the wide table as ';'-separated gzip CSV with a header, replacing it."""
    write_csv(wide, path, "plain", mode="overwrite", compression="gzip")


def buyers_nested_table(tracks: DataFrame, lines: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per track with the sorted list of all its buyers; null when never sold.

    Each line is joined to its own invoice and customer. A buyer element holds the
    upper-cased customer name, the company, the line's unit price and the quantity. The
    per-track list is built with a partial (map-side) collect, so a best-selling track's
    list is merged from per-partition pieces.
    """
    s = _sales(lines, invoices, customers).select(
        F.col("TrackId").alias("__track"),
        F.upper("__cname").alias("name"),
        F.col("__company").alias("company"),
        F.when(F.col("Quantity") != 0, F.col("LinePrice") / F.col("Quantity")).cast("double").alias("unit_price"),
        F.col("Quantity").cast("long").alias("quantity"),
    )
    # Each field is preceded by its null flag, so an ascending struct sort puts nulls last.
    keyed = F.struct(
        F.col("name").isNull().alias("n0"),
        F.col("name"),
        F.col("company").isNull().alias("n1"),
        F.col("company"),
        F.col("unit_price").isNull().alias("n2"),
        F.col("unit_price"),
        F.col("quantity").isNull().alias("n3"),
        F.col("quantity"),
    )
    users = s.groupBy("__track").agg(F.sort_array(F.collect_list(keyed)).alias("__users"))
    t = tracks.select(
        "TrackId",
        "Name",
        "AlbumTitle",
        "ArtistName",
        F.col("GenreName").cast("string"),
        F.col("MediaName").cast("string"),
        F.col("UnitPrice").cast("double"),
    )
    return t.join(users, F.col("TrackId") == F.col("__track"), "left").select(
        "TrackId",
        "Name",
        "AlbumTitle",
        "ArtistName",
        "GenreName",
        "MediaName",
        "UnitPrice",
        F.transform(
            "__users",
            lambda u: F.struct(
                u["name"].alias("name"),
                u["company"].alias("company"),
                u["unit_price"].alias("unit_price"),
                u["quantity"].alias("quantity"),
            ),
        ).alias("Users"),
    )


def write_buyers_nested_table(nested: DataFrame, path: str) -> None:
    """Write the nested table as Parquet, which keeps the buyer lists."""
    nested.write.mode("overwrite").parquet(path)
