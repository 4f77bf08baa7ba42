"""Entity resolution that matches and merges passenger records of the same person.

A record is a row of the passenger dimension: one document number, exactly as entered. A missing or placeholder number
cannot identify a passenger, so each ticket with one is treated as a separate record. Two records match if

* their document numbers differ only in whitespace, punctuation or case, or
* they share an email address or phone number, and their names differ by at most one typo, ignoring word order, case,
  accents and script. This matches renewed documents and tickets without a document number.

A contact or a name alone is insufficient: households and agencies share contacts, and unrelated people share names.
Conflicting evidence weakens a contact match. A shared contact does not link records whose name, document and other
contact all differ. A contact used by more than ``MAX_HOUSEHOLD_NAMES`` names only links a ticket without a document to
a single, unambiguous document with exactly the same name.

Each rule generates match keys per record, and records that share a key are linked, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.names import tokenize_name, hash_typo_variants
from starmart.functions.text import lower, upper
from starmart.operators.graphs import connected_components, build_shared_key_edges
from starmart.operators.skew import skew_join
from starmart.plans.dimensions import PASSENGER_ATTRIBUTES, with_contacts
from starmart.plans.staging import read_staged_tables
from starmart.scratch import materialize
from starmart.sources.extracts import PLACEHOLDER_PASSENGER_ID

# Shorter values are placeholders entered in a required form field, not real phone numbers.
MIN_PHONE_DIGITS = 7
# A contact with more distinct names than this is assumed to belong to an agency or employer.
MAX_HOUSEHOLD_NAMES = 4


def _normalize_document_number(passenger_id: Column) -> Column:
    return upper(F.regexp_replace(passenger_id, r"[^\p{L}\p{N}]", ""))


def _build_identity_records(tickets: DataFrame) -> DataFrame:
    """Return tickets with their ``record`` key and normalized ``document`` (null if missing or a placeholder)."""
    document = _normalize_document_number(F.col("passenger_id"))
    has_document = (document != "") & (
        document != _normalize_document_number(F.lit(PLACEHOLDER_PASSENGER_ID))
    )
    id_key = F.concat(F.lit("id:"), "passenger_id")
    ticket_key = F.concat(F.lit("ticket:"), "ticket_no")
    return with_contacts(tickets).select(
        F.when(has_document, id_key).otherwise(ticket_key).alias("record"),
        F.when(has_document, document).alias("document"),
        "ticket_no",
        "passenger_id",
        *PASSENGER_ATTRIBUTES,
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that is true if a group has more than one distinct non-null value."""
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.coalesce(F.min(hashed) != F.max(hashed), F.lit(False))


def _find_shared_contacts(ticket_records: DataFrame) -> DataFrame:
    """Return the rows with a name and a contact shared across records, adding ``other_contact`` and ``is_personal``."""
    email = lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    contact_columns = {
        "email": F.when(email.contains("@"), email),
        "phone": F.when(F.length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    }
    unpivot_sql = "stack(2, email, phone, phone, email) AS (contact, other_contact)"
    contacts = ticket_records.withColumns(contact_columns).selectExpr(
        "record", "document", "passenger_name", unpivot_sql
    )
    contacts = contacts.dropna(subset="contact")
    # Most contacts belong to a single record and cannot produce a match, so drop them before normalizing names.
    shared = (
        contacts.groupBy("contact")
        .agg(_has_multiple_values("record").alias("is_shared"))
        .filter("is_shared")
    )
    tokenized = (
        skew_join(contacts, shared, "contact", "left_semi")
        .distinct()
        .withColumn("words", tokenize_name("passenger_name"))
    )
    tokenized = materialize(tokenized.drop("passenger_name")).filter(
        F.array_size("words") > 0
    )
    contact_flags = tokenized.groupBy("contact").agg(
        (F.count_distinct("words") <= MAX_HOUSEHOLD_NAMES).alias("is_personal")
    )
    return skew_join(tokenized, contact_flags, "contact")


def _build_match_keys(ticket_records: DataFrame) -> DataFrame:
    """Build ``(node, key)`` rows for the document rule and the contact-and-name rule."""
    exact_hash = F.array(F.xxhash64("words"))
    name_hashes = F.when(
        F.col("is_personal"), F.concat(exact_hash, hash_typo_variants(F.col("words")))
    ).otherwise(exact_hash)
    variants = _find_shared_contacts(ticket_records).withColumn(
        "spelling", F.explode(name_hashes)
    )
    candidates = materialize(
        variants.withColumn("key", F.concat_ws(" ", "spelling", "contact"))
    )
    is_ambiguous = _has_multiple_values("document") & (
        ~F.bool_and("is_personal")
        | (_has_multiple_values("words") & _has_multiple_values("other_contact"))
    )
    ambiguous_keys = (
        candidates.groupBy("key").agg(is_ambiguous.alias("in_doubt")).filter("in_doubt")
    )
    name_keys = skew_join(
        candidates.select("record", "key"), ambiguous_keys, "key", "left_anti"
    ).select("record", "key")
    return (
        ticket_records.select("record", "document")
        .dropna()
        .union(name_keys)
        .toDF("node", "key")
    )


def merge_passengers(tickets: DataFrame) -> DataFrame:
    """Return one row per passenger record in staged ``tickets``, with the person it resolves to.

    ``record`` is ``id:<passenger_id>`` or ``ticket:<ticket_no>``, and ``person`` is the person's smallest record key.
    The merged document number, name, email and phone each take the latest non-empty value across the person's tickets.
    """
    ticket_records = materialize(_build_identity_records(tickets))
    components = connected_components(
        build_shared_key_edges(materialize(_build_match_keys(ticket_records)))
    )

    attributes = {
        "passenger_id": F.when(F.isnotnull("document"), F.col("passenger_id")),
        **{name: F.nullif(F.trim(name), F.lit("")) for name in PASSENGER_ATTRIBUTES},
    }
    latest_value_aggs = [
        F.max(
            F.when(value.isNotNull(), F.struct("ticket_no", value.alias("value")))
        ).alias(f"merged_{name}")
        for name, value in attributes.items()
    ]
    records = materialize(
        ticket_records.groupBy("record")
        .agg(
            F.max("passenger_id").alias("passenger_id"),
            F.max_by("passenger_name", "ticket_no").alias("passenger_name"),
            F.count("*").alias("ticket_count"),
            *latest_value_aggs,
        )
        .join(components.toDF("record", "component"), "record", "left")
        .withColumn("component", F.coalesce("component", "record"))
    )
    people = records.groupBy("component").agg(
        F.min("record").alias("person"),
        F.count("*").alias("merged_records"),
        *[
            F.max(f"merged_{name}")["value"].alias(f"merged_{name}")
            for name in attributes
        ],
    )
    record_details = records.select(
        "component", "record", "passenger_id", "passenger_name", "ticket_count"
    )
    return skew_join(record_details, people, "component").drop("component")


def match_similar_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each passenger record with its resolved person and that person's merged name and contacts."""
    return merge_passengers(read_staged_tables(spark, source_dir)["tickets"])
