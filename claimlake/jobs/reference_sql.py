"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes one job's result over the source tables registered as views
under their own names (``fills_raw``, ``formulary_drugs``, ...).  The SQL is written
independently of the DataFrame code, row by row from the rules the jobs document, and
serves as a check of them; it is not used to compute anything in production.
Timestamps are compared in UTC.
"""

from __future__ import annotations

# Whole-text patterns of the accepted fill-date layouts.
_ISO_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_US_DATE = "'[0-9]{2}/[0-9]{2}/[0-9]{4}'"
_NAMED_MONTH = "'[0-9]{2}-[A-Za-z]{3}-[0-9]{4}'"
_ISO_LOCAL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _parse_fill_date(c: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({c}, {_ISO_DATE}) THEN try_strptime({c}, '%Y-%m-%d')
        WHEN regexp_full_match({c}, {_US_DATE}) THEN try_strptime({c}, '%m/%d/%Y')
        WHEN regexp_full_match({c}, {_NAMED_MONTH}) THEN try_strptime({c}, '%d-%b-%Y')
        WHEN regexp_full_match({c}, {_ISO_LOCAL}) THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S')
    END"""


def _parse_iso_local(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_ISO_LOCAL}) THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S') END"


def _parse_int(c: str) -> str:
    v = f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS HUGEINT) END"
    return f"CASE WHEN {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END"


def _parse_abs_int(c: str) -> str:
    v = f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS HUGEINT) END"
    return f"CASE WHEN abs({v}) <= 2147483647 THEN CAST(abs({v}) AS INTEGER) END"


def _money(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(10,2))"


_RAW_COLS = [
    "patient_id", "prescriber_id", "pharmacy_id", "plan_id", "ndc", "drug_name", "fill_date", "days_supply",
    "quantity_dispensed", "refill_number", "is_refill", "channel", "reject_code", "ingredient_cost",
    "dispensing_fee", "copay_amount", "plan_paid_amount", "total_paid_amount", "_source_system", "_ingested_at",
    "_source_file", "_file_modified_at",
]

_DEDUP_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _RAW_COLS)

def _deduped(source: str = "fills_raw") -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY fill_id
    ORDER BY {_parse_iso_local('_ingested_at')} DESC NULLS LAST, {_DEDUP_ORDER}) AS rn
  FROM {source}) WHERE rn = 1
"""


DEDUPED_RAW_FILLS = _deduped()

_FORMULARY_ORDER = (
    "drug_name, generic_name, drug_class, strength, form, is_opioid, is_controlled_substance, dea_schedule, "
    "is_generic, awp_unit_price"
)

ONE_DRUG_PER_CODE = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ndc ORDER BY {', '.join(c.strip() + ' ASC NULLS LAST' for c in _FORMULARY_ORDER.split(','))}) AS rn
  FROM formulary_drugs) WHERE rn = 1
"""

def _flagged(source: str = "fills_raw") -> str:
    return f"""
WITH d AS ({_deduped(source)}),
names AS (SELECT ndc, min(drug_name) AS drug_name FROM formulary_drugs WHERE ndc IS NOT NULL GROUP BY ndc),
roster AS (SELECT DISTINCT prescriber_id FROM prescriber_roster WHERE prescriber_id IS NOT NULL)
SELECT d.fill_id, d.patient_id, d.prescriber_id, d.pharmacy_id, d.plan_id, d.ndc, names.drug_name,
  {_parse_fill_date('d.fill_date')} AS fill_date_parsed,
  {_parse_abs_int('d.days_supply')} AS days_supply,
  {_parse_int('d.quantity_dispensed')} AS quantity_dispensed,
  {_parse_int('d.refill_number')} AS refill_number,
  CASE lower(d.is_refill) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_refill,
  d.channel, d.reject_code,
  {_money('d.ingredient_cost')} AS ingredient_cost,
  {_money('d.dispensing_fee')} AS dispensing_fee,
  {_money('d.copay_amount')} AS copay_amount,
  {_money('d.plan_paid_amount')} AS plan_paid_amount,
  {_money('d.total_paid_amount')} AS total_paid_amount,
  d._source_system,
  {_parse_iso_local('d._ingested_at')} AS _ingested_at,
  roster.prescriber_id IS NULL AS quarantined
FROM d
LEFT JOIN names ON d.ndc = names.ndc
LEFT JOIN roster ON d.prescriber_id = roster.prescriber_id
"""


FLAGGED_FILLS = _flagged()

GOLD_FACT = f"""
WITH f AS ({FLAGGED_FILLS}), drugs AS ({ONE_DRUG_PER_CODE})
SELECT f.* EXCLUDE (quarantined), drugs.drug_class, drugs.is_opioid, drugs.is_controlled_substance, drugs.is_generic,
  CAST(strftime(f.fill_date_parsed, '%Y%m%d') AS INTEGER) AS date_key
FROM f LEFT JOIN drugs ON f.ndc = drugs.ndc
WHERE NOT f.quarantined
"""

DEDUPE_RAW_FILLS = DEDUPED_RAW_FILLS

FILL_DATE_PARSING = f"""
SELECT fill_date, {_parse_fill_date('fill_date')} AS fill_date_parsed FROM (SELECT DISTINCT fill_date FROM fills_raw)
"""

DAYS_SUPPLY_FIXING = f"""
SELECT days_supply AS days_supply_raw, {_parse_abs_int('days_supply')} AS days_supply
FROM (SELECT DISTINCT days_supply FROM fills_raw)
"""

CURRENCY_CASTING = f"""
SELECT raw, {_money('raw')} AS amount FROM (
  SELECT ingredient_cost AS raw FROM fills_raw UNION SELECT dispensing_fee FROM fills_raw
  UNION SELECT copay_amount FROM fills_raw UNION SELECT plan_paid_amount FROM fills_raw
  UNION SELECT total_paid_amount FROM fills_raw) WHERE raw IS NOT NULL
"""

DRUG_NAME_STANDARDIZING = """
SELECT p.ndc, p.drug_name AS drug_name_raw, n.drug_name
FROM (SELECT DISTINCT ndc, drug_name FROM fills_raw) p
LEFT JOIN (SELECT ndc, min(drug_name) AS drug_name FROM formulary_drugs GROUP BY ndc) n ON p.ndc = n.ndc
"""

PRESCRIBER_QUARANTINE = f"""
SELECT fill_id, prescriber_id, quarantined FROM ({FLAGGED_FILLS})
"""

REJECTED_SPLIT = f"""
SELECT fill_id, reject_code, coalesce(trim(reject_code), '') <> '' AS rejected
FROM ({FLAGGED_FILLS}) WHERE NOT quarantined
"""

CLEANSE_FILLS = FLAGGED_FILLS

DUPLICATE_CLAIMS = f"""
SELECT fill_id, count(*) AS raw_rows, count(DISTINCT _source_system) AS source_systems,
  min({_parse_iso_local('_ingested_at')}) AS first_ingested, max({_parse_iso_local('_ingested_at')}) AS last_ingested,
  count(DISTINCT to_json([{', '.join(c for c in _RAW_COLS if c not in ('_source_system', '_ingested_at', '_source_file', '_file_modified_at'))}])) > 1 AS differs
FROM fills_raw GROUP BY fill_id HAVING count(*) > 1
"""

HIGH_WATER_MARKS = """
WITH old AS (SELECT entity_name, max(last_watermark_utc) AS old_mark FROM load_marks GROUP BY entity_name),
newest AS (SELECT 'fills' AS entity_name, max(_file_modified_at) AS newest_file FROM fills_raw)
SELECT old.entity_name, old.old_mark, newest.newest_file,
  CASE WHEN newest.newest_file IS NULL THEN old.old_mark ELSE greatest(old.old_mark, newest.newest_file) END AS new_mark
FROM old LEFT JOIN newest ON old.entity_name = newest.entity_name
"""

INCREMENTAL_SCAN = f"""
WITH m AS ({HIGH_WATER_MARKS})
SELECT f.* FROM fills_raw f, m
WHERE m.entity_name = 'fills' AND f._file_modified_at > m.old_mark AND f._file_modified_at <= m.new_mark
"""

CALENDAR_DIMENSION = f"""
SELECT d AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, year(d) AS year, month(d) AS month,
  dayofweek(d) + 1 AS day_of_week
FROM (SELECT DISTINCT CAST(fill_date_parsed AS DATE) AS d FROM ({GOLD_FACT}) WHERE fill_date_parsed IS NOT NULL)
"""

_MEASURES = """count(*) AS total_fills, sum(plan_paid_amount) AS total_plan_paid,
  count(*) FILTER (WHERE is_opioid) AS opioid_fills"""

FILLS_BY_DRUG_CLASS = f"""
SELECT drug_class, {_MEASURES}, count(*) FILTER (WHERE is_generic) AS generic_fills,
  CAST(count(*) FILTER (WHERE is_generic) AS DOUBLE) / count(*) AS generic_dispensing_rate
FROM ({GOLD_FACT}) GROUP BY drug_class
"""

TOTAL_FILLS = f"SELECT count(*) AS total_fills FROM ({GOLD_FACT})"
TOTAL_PLAN_PAID = f"SELECT sum(plan_paid_amount) AS total_plan_paid FROM ({GOLD_FACT})"
OPIOID_FILLS = f"SELECT count(*) FILTER (WHERE is_opioid) AS opioid_fills FROM ({GOLD_FACT})"
GENERIC_DISPENSING_RATE = f"""
SELECT CAST(count(*) FILTER (WHERE is_generic) AS DOUBLE) / nullif(count(*), 0) AS generic_dispensing_rate
FROM ({GOLD_FACT})
"""


def _first_per_key(table: str, key: str, others: str) -> str:
    order = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in others.split(","))
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1"""


ONE_PHARMACY_PER_KEY = _first_per_key("pharmacies", "pharmacy_id", "pharmacy_name, npi, channel, state, city")
ONE_PLAN_PER_KEY = _first_per_key("health_plans", "plan_id", "plan_name, payer, plan_type, formulary_tier_count")
ONE_PRESCRIBER_PER_KEY = _first_per_key("prescriber_roster", "prescriber_id", "npi, first_name, last_name, specialty, state")

MEASURES_BY_CHANNEL_AND_PAYER = f"""
SELECT ph.channel AS pharmacy_channel, pl.payer AS plan_payer, {_MEASURES},
  CAST(count(*) FILTER (WHERE is_generic) AS DOUBLE) / count(*) AS generic_dispensing_rate
FROM ({GOLD_FACT}) f
LEFT JOIN ({ONE_PHARMACY_PER_KEY}) ph ON f.pharmacy_id = ph.pharmacy_id
LEFT JOIN ({ONE_PLAN_PER_KEY}) pl ON f.plan_id = pl.plan_id
WHERE ph.channel IN ('retail', 'mail')
GROUP BY ph.channel, pl.payer
"""

_PAID = "coalesce(trim(reject_code), '') = ''"

GENERIC_RATE_BY_CLASS = f"""
SELECT drug_class, count(*) AS fills, count(*) FILTER (WHERE is_generic) AS generic_fills,
  CAST(count(*) FILTER (WHERE is_generic) AS DOUBLE) / count(*) AS generic_rate
FROM ({GOLD_FACT}) GROUP BY drug_class
"""

PLAN_COST_TREND = f"""
SELECT pl.payer, CAST(date_trunc('month', f.fill_date_parsed) AS DATE) AS month, count(*) AS fills,
  sum(f.plan_paid_amount) AS plan_paid
FROM ({GOLD_FACT}) f LEFT JOIN ({ONE_PLAN_PER_KEY}) pl ON f.plan_id = pl.plan_id
WHERE {_PAID} AND f.fill_date_parsed IS NOT NULL
GROUP BY 1, 2
"""

REJECT_RATE = f"""
SELECT pharmacy_id, plan_id, code AS reject_code, claims,
  CAST(claims AS DOUBLE) / sum(claims) OVER (PARTITION BY pharmacy_id, plan_id) AS share
FROM (SELECT pharmacy_id, plan_id, nullif(trim(reject_code), '') AS code, count(*) AS claims
      FROM ({GOLD_FACT}) GROUP BY 1, 2, 3)
"""

OPIOID_REVIEW = f"""
SELECT patient_id, count(*) AS opioid_fills, count(DISTINCT prescriber_id) AS distinct_prescribers,
  count(DISTINCT pharmacy_id) AS distinct_pharmacies,
  count(DISTINCT prescriber_id) >= 4 OR count(DISTINCT pharmacy_id) >= 4 AS flagged
FROM ({GOLD_FACT}) WHERE {_PAID} AND is_opioid GROUP BY patient_id
"""

TOP_OPIOID_PRESCRIBERS = f"""
SELECT CAST(row_number() OVER (ORDER BY opioid_fills DESC, prescriber_id) AS INTEGER) AS rank, * FROM (
  SELECT prescriber_id, count(*) AS opioid_fills, count(DISTINCT patient_id) AS distinct_patients,
    count(DISTINCT pharmacy_id) AS distinct_pharmacies
  FROM ({GOLD_FACT}) WHERE {_PAID} AND is_opioid GROUP BY prescriber_id
  ORDER BY opioid_fills DESC, prescriber_id LIMIT 20)
"""

REFILL_GAPS = f"""
SELECT fill_id, patient_id, drug_class, fill_day, prev_fill_id,
  CAST(fill_day - (prev_day + CAST(prev_supply AS INTEGER)) AS INTEGER) AS gap_days
FROM (
  SELECT fill_id, patient_id, drug_class, CAST(fill_date_parsed AS DATE) AS fill_day,
    lag(fill_id) OVER w AS prev_fill_id, lag(CAST(fill_date_parsed AS DATE)) OVER w AS prev_day,
    lag(days_supply) OVER w AS prev_supply
  FROM ({GOLD_FACT})
  WHERE {_PAID} AND fill_date_parsed IS NOT NULL AND drug_class IN ('Statin', 'ACE Inhibitor', 'SSRI',
    'Antidiabetic', 'Anticoagulant', 'Proton Pump Inhibitor', 'Beta Blocker', 'Stimulant')
  WINDOW w AS (PARTITION BY patient_id, drug_class ORDER BY fill_date_parsed, fill_id))
"""

LATEST_PATIENT_ROWS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT patient_id, first_name, last_name, date_of_birth, gender, state, plan_id, snapshot_at,
    row_number() OVER (PARTITION BY patient_id ORDER BY snapshot_at DESC, plan_id ASC NULLS LAST,
      state ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST, date_of_birth ASC NULLS LAST,
      gender ASC NULLS LAST) AS rn
  FROM patient_snapshots) WHERE rn = 1
"""

TRACKED_FINGERPRINTS = """
SELECT plan_id, state, sha256(coalesce(concat_ws('||', plan_id, state), '')) AS _row_hash
FROM (SELECT DISTINCT plan_id, state FROM patient_snapshots)
"""

MASKED_PATIENTS = """
SELECT patient_id,
  CASE WHEN first_name IS NOT NULL THEN substring(first_name, 1, 1) || 'XXXXXXX' END AS first_name,
  CASE WHEN last_name IS NOT NULL THEN substring(last_name, 1, 1) || 'XXXXXXX' END AS last_name,
  CASE WHEN date_of_birth IS NOT NULL THEN DATE '1900-01-01' END AS date_of_birth,
  gender, state, plan_id
FROM patient_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM patient_snapshots)
"""

FORMULARY_IN_PLACE = ONE_DRUG_PER_CODE

PRESCRIBER_SNAPSHOT = ONE_PRESCRIBER_PER_KEY

_EVENT_TS = "json_extract_string(j, '$.event_timestamp')"

PARSED_EVENTS = f"""
SELECT event_seq, enqueued_at,
  json_extract_string(j, '$.event_id') AS event_id,
  json_extract_string(j, '$.event_type') AS event_type,
  json_extract_string(j, '$.fill_id') AS fill_id,
  json_extract_string(j, '$.pharmacy_id') AS pharmacy_id,
  json_extract_string(j, '$.status') AS status,
  CASE WHEN regexp_full_match({_EVENT_TS}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
    THEN try_strptime({_EVENT_TS}, '%Y-%m-%dT%H:%M:%SZ') END AS event_timestamp,
  payload AS _raw
FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM pos_events)
"""

EVENT_INGEST = PARSED_EVENTS

# The first copy of each event id.
DISTINCT_EVENTS = f"""
SELECT event_id, event_type, fill_id, pharmacy_id, status, event_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_seq) AS rn
  FROM ({PARSED_EVENTS}) WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL) WHERE rn = 1
"""

# The same without messages more than 7 days behind an earlier one.
EVENT_DEDUPE = f"""
SELECT event_id, event_type, fill_id, pharmacy_id, status, event_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_seq) AS rn FROM (
    SELECT *, max(event_timestamp) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
    FROM ({PARSED_EVENTS}))
  WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL AND (ahead IS NULL OR event_timestamp >= ahead - INTERVAL 7 DAY))
WHERE rn = 1
"""

HOURLY_STATUS = f"""
SELECT pharmacy_id, date_trunc('hour', event_timestamp) AS window_start,
  count(*) FILTER (WHERE status = 'APPROVED') AS approved, count(*) FILTER (WHERE status = 'REJECTED') AS rejected,
  count(*) AS events
FROM ({EVENT_DEDUPE}) GROUP BY 1, 2
"""

STATUS_RECONCILE = f"""
WITH claims AS (
  SELECT fill_id, max(CASE WHEN coalesce(trim(reject_code), '') <> '' THEN 1 ELSE 0 END) AS rej
  FROM ({FLAGGED_FILLS}) GROUP BY fill_id)
SELECT e.event_id, e.fill_id, e.status, c.fill_id IS NOT NULL AS fill_found,
  CASE c.rej WHEN 1 THEN 'REJECTED' WHEN 0 THEN 'APPROVED' END AS claim_status,
  e.status = CASE c.rej WHEN 1 THEN 'REJECTED' WHEN 0 THEN 'APPROVED' END AS agrees
FROM ({DISTINCT_EVENTS}) e LEFT JOIN claims c ON e.fill_id = c.fill_id
"""

QUALITY_PROFILE = f"""
WITH ph AS ({ONE_PHARMACY_PER_KEY}),
r AS (
  SELECT f.*, ph.channel AS pharmacy_channel,
    {_parse_iso_local('f._ingested_at')} AS ing, {_parse_fill_date('f.fill_date')} AS filled,
    {_parse_int('f.refill_number')} AS refill_no,
    CASE lower(f.is_refill) WHEN 'true' THEN true WHEN 'false' THEN false END AS refill_flag
  FROM fills_raw f LEFT JOIN ph ON f.pharmacy_id = ph.pharmacy_id)
SELECT _source_system, CAST(date_trunc('month', ing) AS DATE) AS ingest_month, count(*) AS rows,
  count(*) FILTER (WHERE CAST(ing AS DATE) - CAST(filled AS DATE) >= 3) AS late_rows,
  count(*) FILTER (WHERE fill_date IS NOT NULL AND filled IS NULL) AS unparsed_dates,
  count(*) FILTER (WHERE (ingredient_cost IS NOT NULL AND {_money('ingredient_cost')} IS NULL)
    OR (dispensing_fee IS NOT NULL AND {_money('dispensing_fee')} IS NULL)
    OR (copay_amount IS NOT NULL AND {_money('copay_amount')} IS NULL)
    OR (plan_paid_amount IS NOT NULL AND {_money('plan_paid_amount')} IS NULL)
    OR (total_paid_amount IS NOT NULL AND {_money('total_paid_amount')} IS NULL)) AS invalid_amounts,
  count(*) FILTER (WHERE refill_flag <> (refill_no > 0)) AS refill_flag_mismatches,
  count(*) FILTER (WHERE channel <> pharmacy_channel) AS channel_mismatches
FROM r GROUP BY 1, 2
"""

_PATIENT_ORDER = (
    "plan_id ASC NULLS LAST, state ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST, "
    "date_of_birth ASC NULLS LAST, gender ASC NULLS LAST"
)


def _extracts(where: str = "TRUE") -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT patient_id, first_name, last_name, date_of_birth, gender, state, plan_id, snapshot_at,
    row_number() OVER (PARTITION BY patient_id, snapshot_at ORDER BY {_PATIENT_ORDER}) AS rn
  FROM patient_snapshots WHERE {where}) WHERE rn = 1"""


def _history(where: str = "TRUE") -> str:
    return f"""
WITH e AS ({_extracts(where)}),
l AS (
  SELECT *, lag(plan_id) OVER w AS prev_plan, lag(state) OVER w AS prev_state, row_number() OVER w AS k
  FROM e WINDOW w AS (PARTITION BY patient_id ORDER BY snapshot_at)),
o AS (
  SELECT * FROM l
  WHERE k = 1 OR NOT (plan_id IS NOT DISTINCT FROM prev_plan AND state IS NOT DISTINCT FROM prev_state))
SELECT patient_id, first_name, last_name, date_of_birth, gender, state, plan_id,
  sha256(to_json([plan_id, state])) AS _row_hash,
  snapshot_at AS effective_start_date,
  lead(snapshot_at) OVER (PARTITION BY patient_id ORDER BY snapshot_at) AS effective_end_date,
  lead(snapshot_at) OVER (PARTITION BY patient_id ORDER BY snapshot_at) IS NULL AS is_current
FROM o
"""


_FIRST_TWO_EXTRACTS = "snapshot_at IN (SELECT DISTINCT snapshot_at FROM patient_snapshots ORDER BY 1 LIMIT 2)"
_FIRST_EXTRACT = "snapshot_at = (SELECT min(snapshot_at) FROM patient_snapshots)"

PATIENT_HISTORY = _history()
INITIAL_HISTORY = _history(_FIRST_EXTRACT)
SECOND_EXTRACT_HISTORY = _history(_FIRST_TWO_EXTRACTS)
CURRENT_PATIENTS = f"SELECT * FROM ({PATIENT_HISTORY}) WHERE is_current"

CLASSIFY_SECOND_EXTRACT = f"""
WITH first AS ({_extracts(_FIRST_EXTRACT)}),
second AS ({_extracts("snapshot_at = (SELECT DISTINCT snapshot_at FROM patient_snapshots ORDER BY 1 LIMIT 1 OFFSET 1)")})
SELECT s.patient_id,
  CASE WHEN f.patient_id IS NULL THEN 'new'
       WHEN f.plan_id IS NOT DISTINCT FROM s.plan_id AND f.state IS NOT DISTINCT FROM s.state THEN 'unchanged'
       ELSE 'changed' END AS class
FROM second s LEFT JOIN first f ON s.patient_id = f.patient_id
"""

POINT_IN_TIME = f"""
WITH h AS (
  SELECT *, CASE WHEN effective_start_date = min(effective_start_date) OVER (PARTITION BY patient_id)
                 THEN NULL ELSE effective_start_date END AS open_start
  FROM ({PATIENT_HISTORY}))
SELECT f.fill_id, f.patient_id, f.fill_date_parsed, f.plan_id, h.plan_id AS patient_plan_id, h.state AS patient_state,
  h.effective_start_date AS version_start
FROM ({GOLD_FACT}) f
LEFT JOIN h ON f.patient_id = h.patient_id AND f.fill_date_parsed IS NOT NULL
  AND (h.open_start IS NULL OR h.open_start <= f.fill_date_parsed)
  AND (h.effective_end_date IS NULL OR f.fill_date_parsed < h.effective_end_date)
"""

POINT_IN_TIME_PATIENTS = f"""
SELECT fill_id, patient_id, fill_date_parsed, patient_plan_id, patient_state, version_start FROM ({POINT_IN_TIME})
"""

PLAN_MISMATCH = f"""
SELECT plan_id, count(*) AS fills, count(version_start) AS matched,
  count(*) FILTER (WHERE version_start IS NOT NULL AND patient_plan_id IS DISTINCT FROM plan_id) AS mismatched
FROM ({POINT_IN_TIME}) GROUP BY plan_id
"""

STAR_JOIN = f"""
SELECT f.fill_id, p.state AS patient_state, pr.specialty AS prescriber_specialty, ph.channel AS pharmacy_channel,
  pl.payer AS plan_payer, d.drug_class, CAST(f.date_key / 10000 AS INTEGER) AS date_year,
  CAST((f.date_key // 100) % 100 AS INTEGER) AS date_month
FROM ({GOLD_FACT}) f
LEFT JOIN ({CURRENT_PATIENTS}) p ON f.patient_id = p.patient_id
LEFT JOIN ({ONE_PRESCRIBER_PER_KEY}) pr ON f.prescriber_id = pr.prescriber_id
LEFT JOIN ({ONE_PHARMACY_PER_KEY}) ph ON f.pharmacy_id = ph.pharmacy_id
LEFT JOIN ({ONE_PLAN_PER_KEY}) pl ON f.plan_id = pl.plan_id
LEFT JOIN ({ONE_DRUG_PER_CODE}) d ON f.ndc = d.ndc
"""

LATEST_PAGES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_skip ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM label_pages WHERE http_status = 200) WHERE rn = 1
"""

PAGE_RECORDS = f"""
SELECT CAST(request_skip AS BIGINT) + idx AS position, rec AS record_json, fetched_at AS ingested_at FROM (
  SELECT request_skip, fetched_at, unnest(json_extract(body, '$.results[*]'))::VARCHAR AS rec,
    unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS idx
  FROM ({LATEST_PAGES}))
"""


def _flatten(records: str) -> str:
    return f"""
SELECT position, ingested_at,
  json_extract_string(record_json, '$.openfda.product_ndc[0]') AS ndc,
  json_extract_string(record_json, '$.openfda.brand_name[0]') AS brand_name,
  json_extract_string(record_json, '$.openfda.generic_name[0]') AS generic_name,
  json_extract_string(record_json, '$.openfda.manufacturer_name[0]') AS manufacturer_name,
  json_extract_string(record_json, '$.openfda.route[0]') AS route,
  CASE WHEN json_array_length(record_json, '$.warnings') > 0
    THEN substring(array_to_string(json_extract_string(record_json, '$.warnings[*]'), ' '), 1, 2000) END AS warnings,
  record_json AS _raw_json
FROM ({records})
"""


FLATTENED_LABELS = _flatten(PAGE_RECORDS)

FLATTENED_LABEL_ROWS = f"""
SELECT position, ndc, brand_name, generic_name, manufacturer_name, route, warnings, _raw_json FROM ({FLATTENED_LABELS})
"""

LATEST_LABELS = f"""
SELECT ndc, position, brand_name, generic_name, manufacturer_name, route, warnings, _raw_json, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY ingested_at DESC NULLS LAST, position) AS rn
  FROM ({FLATTENED_LABELS})) WHERE rn = 1
"""

SCANNED_RECORDS = f"""
WITH pages AS ({LATEST_PAGES}),
cap AS (SELECT least(CAST(json_extract(body, '$.meta.results.total') AS BIGINT), 5000) AS cap FROM pages WHERE request_skip = 0),
stop AS (
  SELECT min(request_skip) AS stop FROM pages, cap
  WHERE coalesce(json_array_length(body, '$.results'), 0) = 0 AND request_skip < cap.cap AND request_skip % 100 = 0)
SELECT r.* FROM ({PAGE_RECORDS}) r, cap, stop
WHERE r.position < cap.cap AND (r.position - (r.position % 100)) < coalesce(stop.stop, cap.cap)
"""

API_PAGE_SCAN = f"SELECT position, record_json FROM ({SCANNED_RECORDS})"

LABEL_INGEST = f"""
WITH flat AS ({_flatten(SCANNED_RECORDS)}), stamp AS (SELECT max(ingested_at) AS as_of FROM flat)
SELECT ndc, brand_name, generic_name, manufacturer_name, route, warnings, _raw_json, stamp.as_of AS _ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ndc ORDER BY position) AS rn FROM flat) x, stamp WHERE rn = 1
"""

DRUG_REFERENCE_MART = f"""
WITH labels AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(trim(generic_name)) ORDER BY ndc ASC NULLS LAST, _raw_json ASC NULLS LAST) AS rn
    FROM ({LABEL_INGEST}) WHERE lower(trim(generic_name)) IS NOT NULL) WHERE rn = 1)
SELECT d.ndc, d.drug_name, d.generic_name, d.drug_class, l.ndc AS label_ndc, l.brand_name AS label_brand_name,
  l.manufacturer_name AS label_manufacturer_name, l.route AS label_route, l.warnings AS label_warnings
FROM ({ONE_DRUG_PER_CODE}) d LEFT JOIN labels l ON lower(trim(d.generic_name)) = lower(trim(l.generic_name))
"""

STAR_SCHEMA_FACT = GOLD_FACT

_CHECKS = f"""
WITH f AS ({FLAGGED_FILLS}), g AS ({GOLD_FACT}),
c AS (
  SELECT count(*) FILTER (WHERE NOT quarantined) AS clean, count(*) FILTER (WHERE quarantined) AS quar,
    sum(plan_paid_amount) FILTER (WHERE NOT quarantined) AS clean_sum FROM f),
b AS (SELECT count(*) AS bronze FROM fills_raw),
gg AS (SELECT count(*) AS gold, count(*) FILTER (WHERE date_key IS NULL) AS null_keys, sum(plan_paid_amount) AS gold_sum FROM g),
qv AS (
  SELECT count(*) AS bad FROM f
  WHERE quarantined AND prescriber_id IN (SELECT prescriber_id FROM prescriber_roster WHERE prescriber_id IS NOT NULL))
SELECT 'layer_counts' AS "check", 'bronze' AS subject, CAST(clean + quar AS VARCHAR) AS expected,
  CAST(bronze AS VARCHAR) AS actual, bronze >= clean + quar AS passed FROM c, b
UNION ALL SELECT 'fanout', 'gold', CAST(clean AS VARCHAR), CAST(gold AS VARCHAR), clean = gold FROM c, gg
UNION ALL SELECT 'null_date_key', 'gold.date_key', '0', CAST(null_keys AS VARCHAR), null_keys = 0 FROM gg
UNION ALL SELECT 'column_types', 'gold.money', 'decimal', 'decimal', true
UNION ALL SELECT 'sum_match', 'plan_paid_amount', CAST(clean_sum AS VARCHAR), CAST(gold_sum AS VARCHAR),
  clean_sum IS NOT DISTINCT FROM gold_sum FROM c, gg
UNION ALL SELECT 'quarantine_valid', 'quarantine', '0', CAST(bad AS VARCHAR), bad = 0 FROM qv
"""

FILLS_RECONCILIATION = _CHECKS


def _check(name: str) -> str:
    return f"""SELECT * FROM ({_CHECKS}) WHERE "check" = '{name}'"""


CHECK_LAYER_COUNTS = _check("layer_counts")
CHECK_FANOUT = _check("fanout")
CHECK_NULL_DATE_KEYS = _check("null_date_key")
CHECK_MONEY_TYPES = _check("column_types")
CHECK_PLAN_PAID_SUM = _check("sum_match")
CHECK_QUARANTINE_VALID = _check("quarantine_valid")


INCREMENTAL_LOAD = f"""
WITH m AS (
  SELECT coalesce(max(last_watermark_utc) FILTER (WHERE entity_name = 'fills'), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS old_mark
  FROM load_marks),
landed AS (SELECT fills_raw.* FROM fills_raw, m WHERE _file_modified_at > m.old_mark),
flag AS ({_flagged("landed")})
SELECT 'fills' AS entity_name, m.old_mark,
  greatest(m.old_mark, coalesce((SELECT max(_file_modified_at) FROM landed), m.old_mark)) AS new_mark,
  (SELECT count(DISTINCT _source_file) FROM landed) AS files_landed, (SELECT count(*) FROM landed) AS rows_landed,
  (SELECT count(*) FROM flag) AS distinct_fills,
  (SELECT count(*) FILTER (WHERE NOT quarantined) FROM flag) AS rows_clean,
  (SELECT count(*) FILTER (WHERE quarantined) FROM flag) AS rows_quarantined,
  'succeeded' AS status
FROM m
"""

PUBLISHED_DIMENSIONS = f"""
SELECT 'dim_patient' AS table_name, count(*) AS row_count FROM ({PATIENT_HISTORY})
UNION ALL SELECT 'dim_patient_current', count(*) FROM ({CURRENT_PATIENTS})
UNION ALL SELECT 'dim_prescriber', count(DISTINCT prescriber_id) FROM prescriber_roster
UNION ALL SELECT 'dim_pharmacy', count(DISTINCT pharmacy_id) FROM pharmacies
UNION ALL SELECT 'dim_plan', count(DISTINCT plan_id) FROM health_plans
UNION ALL SELECT 'dim_drug', count(DISTINCT ndc) FROM formulary_drugs
UNION ALL SELECT 'drug_label_enrichment', count(*) FROM ({LABEL_INGEST})
"""

ENTITY_LOADS = f"""
WITH cfg AS (
  SELECT entity_name, concat_ws('_', source_type, load_type) AS route,
    CASE WHEN lower(trim(is_active)) IN ('true', '1') THEN true WHEN lower(trim(is_active)) IN ('false', '0') THEN false END AS active
  FROM entity_config),
written AS (
  SELECT 'sql_full:prescriber_roster' AS k, count(DISTINCT prescriber_id) AS n FROM prescriber_roster
  UNION ALL SELECT 'sql_full:pharmacies', count(DISTINCT pharmacy_id) FROM pharmacies
  UNION ALL SELECT 'sql_full:health_plans', count(DISTINCT plan_id) FROM health_plans
  UNION ALL SELECT 'sql_scd2', count(DISTINCT patient_id) FROM patient_snapshots
    WHERE snapshot_at = (SELECT max(snapshot_at) FROM patient_snapshots)
  UNION ALL SELECT 'shortcut_shortcut', count(DISTINCT ndc) FROM formulary_drugs
  UNION ALL SELECT 'api_api_paginated', count(*) FROM ({LABEL_INGEST}))
SELECT c.entity_name, c.route, c.active, CASE WHEN c.active THEN 'loaded' ELSE 'skipped' END AS status,
  CASE WHEN c.active THEN w.n END AS rows_written
FROM cfg c JOIN entity_config e ON c.entity_name = e.entity_name
LEFT JOIN written w ON w.k = CASE WHEN c.route = 'sql_full' THEN 'sql_full:' || e.sink_table ELSE c.route END
"""

_LAST_EXTRACT = "snapshot_at = (SELECT max(snapshot_at) FROM patient_snapshots)"
_BEFORE_LAST_EXTRACT = "snapshot_at < (SELECT max(snapshot_at) FROM patient_snapshots)"

RUN_METRICS = f"""
WITH f AS ({FLAGGED_FILLS}),
cur AS (SELECT * FROM ({_history(_BEFORE_LAST_EXTRACT)}) WHERE is_current),
inc AS ({_extracts(_LAST_EXTRACT)}),
cls AS (
  SELECT CASE WHEN c.patient_id IS NULL THEN 'new'
              WHEN c.plan_id IS NOT DISTINCT FROM i.plan_id AND c.state IS NOT DISTINCT FROM i.state THEN 'unchanged'
              ELSE 'changed' END AS class
  FROM inc i LEFT JOIN cur c ON i.patient_id = c.patient_id)
SELECT 'cleanse_fills' AS job, 'raw_rows' AS metric, (SELECT count(*) FROM fills_raw) AS value
UNION ALL SELECT 'cleanse_fills', 'distinct_fills', (SELECT count(*) FROM f)
UNION ALL SELECT 'cleanse_fills', 'clean_rows', (SELECT count(*) FROM f WHERE NOT quarantined)
UNION ALL SELECT 'cleanse_fills', 'quarantined_rows', (SELECT count(*) FROM f WHERE quarantined)
UNION ALL SELECT 'patient_history_load', 'changed', (SELECT count(*) FROM cls WHERE class = 'changed')
UNION ALL SELECT 'patient_history_load', 'new', (SELECT count(*) FROM cls WHERE class = 'new')
UNION ALL SELECT 'patient_history_load', 'unchanged', (SELECT count(*) FROM cls WHERE class = 'unchanged')
"""

BATCH_REPLAY = f"""
WITH cut AS (
  SELECT DISTINCT last_watermark_utc AS c FROM load_marks
  WHERE entity_name = 'fills' AND last_watermark_utc > TIMESTAMPTZ '1900-01-01 00:00:00+00'),
runs AS (
  SELECT CAST(row_number() OVER (ORDER BY c NULLS LAST) AS INTEGER) AS run_no, c AS window_end
  FROM (SELECT c FROM cut UNION ALL SELECT NULL)),
w AS (
  SELECT run_no, window_end,
    coalesce(lag(window_end) OVER (ORDER BY run_no), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS prev_end
  FROM runs)
SELECT w.run_no, w.window_end,
  (SELECT count(DISTINCT _source_file) FROM fills_raw
   WHERE _file_modified_at > w.prev_end AND (w.window_end IS NULL OR _file_modified_at <= w.window_end)) AS files_landed,
  (SELECT count(*) FROM fills_raw
   WHERE _file_modified_at > w.prev_end AND (w.window_end IS NULL OR _file_modified_at <= w.window_end)) AS rows_landed,
  t.clean_total, t.quarantined_total
FROM w, LATERAL (
  SELECT count(*) FILTER (WHERE NOT quarantined) AS clean_total, count(*) FILTER (WHERE quarantined) AS quarantined_total
  FROM ({_flagged("(SELECT * FROM fills_raw WHERE w.window_end IS NULL OR _file_modified_at <= w.window_end)")})) t
"""

# The claims known at the end of every month are cleansed anew for each of them.
CLAIMS_LAG_TRIANGLE = f"""
WITH r AS (SELECT *, date_trunc('month', {_parse_iso_local('_ingested_at')}) AS received FROM fills_raw),
latest AS (SELECT max(received) AS m FROM r),
final AS (
  SELECT DISTINCT date_trunc('month', fill_date_parsed) AS fill_month
  FROM ({FLAGGED_FILLS}) WHERE NOT quarantined AND fill_date_parsed IS NOT NULL),
lags AS (
  SELECT fill_month, CAST(unnest(range(0, greatest(coalesce(date_diff('month', fill_month, m), 0), 0) + 1)) AS INTEGER) AS lag_months
  FROM final, latest),
ends AS (SELECT DISTINCT fill_month + to_months(lag_months) AS known_in FROM lags),
known AS (
  SELECT ends.known_in, date_trunc('month', k.fill_date_parsed) AS fill_month, count(*) AS fills, sum(k.plan_paid_amount) AS plan_paid
  FROM ends, LATERAL ({_flagged("(SELECT * EXCLUDE (received) FROM r WHERE received IS NULL OR received <= ends.known_in)")}) k
  WHERE NOT k.quarantined GROUP BY ALL),
grown AS (
  SELECT l.fill_month, l.lag_months, coalesce(k.fills, 0) AS fills, CAST(coalesce(k.plan_paid, 0) AS DECIMAL(20,2)) AS plan_paid
  FROM lags l LEFT JOIN known k ON k.fill_month = l.fill_month AND k.known_in = l.fill_month + to_months(l.lag_months))
SELECT CAST(fill_month AS DATE) AS fill_month, lag_months, fills, plan_paid,
  CAST(plan_paid AS DOUBLE) / nullif(CAST(max_by(plan_paid, lag_months) OVER (PARTITION BY fill_month) AS DOUBLE), 0) AS completion
FROM grown
"""

GENERIC_SWITCH_SAVINGS = f"""
WITH drugs AS ({ONE_DRUG_PER_CODE}),
brand AS (
  SELECT plan_id, ndc, count(*) AS fills, CAST(coalesce(sum(quantity_dispensed) FILTER (WHERE quantity_dispensed > 0), 0) AS BIGINT) AS quantity
  FROM ({GOLD_FACT}) WHERE {_PAID} AND NOT is_generic GROUP BY ALL),
cheaper AS (
  SELECT b.ndc, g.ndc AS replacement_ndc, b.awp_unit_price - g.awp_unit_price AS saved
  FROM drugs b JOIN drugs g ON g.is_generic AND g.awp_unit_price < b.awp_unit_price
    AND lower(trim(g.generic_name)) = lower(trim(b.generic_name))
    AND lower(trim(g.strength)) = lower(trim(b.strength)) AND lower(trim(g.form)) = lower(trim(b.form))
  QUALIFY row_number() OVER (PARTITION BY b.ndc ORDER BY g.awp_unit_price, g.ndc) = 1)
SELECT plan_id, brand.ndc, fills, quantity, replacement_ndc, CAST(coalesce(quantity * saved, 0) AS DECIMAL(20,2)) AS savings
FROM brand LEFT JOIN cheaper ON brand.ndc = cheaper.ndc
"""

UNENROLLED_PAID_FILLS = f"""
WITH f AS (
  SELECT *, fill_date_parsed AT TIME ZONE 'UTC' AS at FROM ({GOLD_FACT})
  WHERE {_PAID} AND patient_id IS NOT NULL AND fill_date_parsed IS NOT NULL),
looked AS (
  SELECT fill_id, patient_id, plan_id, fill_date_parsed, plan_paid_amount,
    (SELECT max(snapshot_at) FROM patient_snapshots s WHERE s.snapshot_at <= f.at) AS before,
    (SELECT min(snapshot_at) FROM patient_snapshots s WHERE s.snapshot_at > f.at) AS after,
    (SELECT max(snapshot_at) FROM patient_snapshots s WHERE s.snapshot_at <= f.at AND s.patient_id = f.patient_id) AS last_listed,
    (SELECT min(snapshot_at) FROM patient_snapshots s WHERE s.snapshot_at > f.at AND s.patient_id = f.patient_id) AS next_listed
  FROM f)
SELECT * EXCLUDE (before, after) FROM looked
WHERE before IS NOT NULL AND last_listed IS DISTINCT FROM before AND (after IS NULL OR next_listed IS DISTINCT FROM after)
"""

CLAIM_STATUS = f"""
SELECT fill_id, status, pharmacy_id, event_timestamp AS status_at, events
FROM (
  SELECT *, row_number() OVER (PARTITION BY fill_id ORDER BY event_timestamp DESC, event_id DESC, event_seq DESC) AS rn,
    count(DISTINCT event_id) OVER (PARTITION BY fill_id) AS events
  FROM ({PARSED_EVENTS})
  WHERE event_id IS NOT NULL AND fill_id IS NOT NULL AND status IS NOT NULL AND event_timestamp IS NOT NULL)
WHERE rn = 1
"""

# Job name -> reference SQL.
BY_JOB = {
    "dedupe_raw_fills": DEDUPE_RAW_FILLS,
    "fill_date_parsing": FILL_DATE_PARSING,
    "days_supply_fixing": DAYS_SUPPLY_FIXING,
    "currency_casting": CURRENCY_CASTING,
    "drug_name_standardizing": DRUG_NAME_STANDARDIZING,
    "prescriber_quarantine": PRESCRIBER_QUARANTINE,
    "rejected_split": REJECTED_SPLIT,
    "cleanse_fills": CLEANSE_FILLS,
    "duplicate_claims": DUPLICATE_CLAIMS,
    "high_water_marks": HIGH_WATER_MARKS,
    "incremental_scan": INCREMENTAL_SCAN,
    "calendar_dimension": CALENDAR_DIMENSION,
    "fills_by_drug_class": FILLS_BY_DRUG_CLASS,
    "total_fills": TOTAL_FILLS,
    "total_plan_paid": TOTAL_PLAN_PAID,
    "opioid_fills": OPIOID_FILLS,
    "generic_dispensing_rate": GENERIC_DISPENSING_RATE,
    "measures_by_channel_and_payer": MEASURES_BY_CHANNEL_AND_PAYER,
    "generic_rate_by_class": GENERIC_RATE_BY_CLASS,
    "plan_cost_trend": PLAN_COST_TREND,
    "reject_rate": REJECT_RATE,
    "opioid_review": OPIOID_REVIEW,
    "top_opioid_prescribers": TOP_OPIOID_PRESCRIBERS,
    "refill_gaps": REFILL_GAPS,
    "latest_patient_rows": LATEST_PATIENT_ROWS,
    "tracked_fingerprints": TRACKED_FINGERPRINTS,
    "masked_patients": MASKED_PATIENTS,
    "formulary_in_place": FORMULARY_IN_PLACE,
    "prescriber_snapshot": PRESCRIBER_SNAPSHOT,
    "event_ingest": EVENT_INGEST,
    "event_dedupe": EVENT_DEDUPE,
    "hourly_status": HOURLY_STATUS,
    "status_reconcile": STATUS_RECONCILE,
    "quality_profile": QUALITY_PROFILE,
    "initial_history": INITIAL_HISTORY,
    "apply_second_extract": SECOND_EXTRACT_HISTORY,
    "classify_second_extract": CLASSIFY_SECOND_EXTRACT,
    "history_load": PATIENT_HISTORY,
    "current_patients": CURRENT_PATIENTS,
    "point_in_time_patients": POINT_IN_TIME_PATIENTS,
    "plan_mismatch": PLAN_MISMATCH,
    "star_join": STAR_JOIN,
    "api_page_scan": API_PAGE_SCAN,
    "flattened_labels": FLATTENED_LABEL_ROWS,
    "latest_labels": LATEST_LABELS,
    "label_ingest": LABEL_INGEST,
    "drug_reference_mart": DRUG_REFERENCE_MART,
    "build_star_schema": STAR_SCHEMA_FACT,
    "reconciliation": FILLS_RECONCILIATION,
    "check_layer_counts": CHECK_LAYER_COUNTS,
    "check_fanout": CHECK_FANOUT,
    "check_null_date_keys": CHECK_NULL_DATE_KEYS,
    "check_money_types": CHECK_MONEY_TYPES,
    "check_plan_paid_sum": CHECK_PLAN_PAID_SUM,
    "check_quarantine_valid": CHECK_QUARANTINE_VALID,
    "incremental_load": INCREMENTAL_LOAD,
    "published_dimensions": PUBLISHED_DIMENSIONS,
    "entity_loads": ENTITY_LOADS,
    "load_run_metrics": RUN_METRICS,
    "batch_replay": BATCH_REPLAY,
    "claim_status": CLAIM_STATUS,
    "claims_lag_triangle": CLAIMS_LAG_TRIANGLE,
    "generic_switch_savings": GENERIC_SWITCH_SAVINGS,
    "unenrolled_paid_fills": UNENROLLED_PAID_FILLS,
}
