"""Plain SQL statements of the audit, for checking the Spark jobs on another engine.

Each constant is a self-contained query over a table named claim_ledger and
states what the matching job in claimlens.operators.audit returns.
"""

AUDIT_BASE_SQL = """
base AS (
  SELECT id, entity_num, created_at,
         trim(debtor, ' ') AS debtor,
         trim(claim_no, ' ') AS claim_no,
         COALESCE(NULLIF(trim(sei_no, ' '), ''), 'SEM_SEI') AS sei,
         COALESCE(NULLIF(trim(protocol, ' '), ''), 'SEM_PROTOCOLO') AS protocol,
         NULLIF(trim(sub_open_rank, ' '), '') AS rank_txt,
         TRY_CAST(NULLIF(regexp_replace(COALESCE(trim(sub_open_rank, ' '), ''), '[^0-9]', '', 'g'), '')
                  AS BIGINT) AS rank_no,
         COALESCE(NULLIF(trim(sub_face_value, ' '), ''), NULLIF(trim(face_value, ' '), '')) AS amount_text,
         page_no, row_pos
  FROM claim_ledger
  WHERE NULLIF(trim(debtor, ' '), '') IS NOT NULL
    AND NULLIF(trim(claim_no, ' '), '') IS NOT NULL
)"""

NORMALIZED_LEDGER_SQL = f"WITH {AUDIT_BASE_SQL} SELECT * FROM base"

REPEATED_ITEMS_SQL = f"""
WITH {AUDIT_BASE_SQL}
SELECT debtor, claim_no, sei, protocol,
       COUNT(*) AS times_saved,
       COUNT(DISTINCT page_no) AS distinct_pages,
       COUNT(DISTINCT row_pos) AS distinct_positions,
       MIN(created_at) AS first_saved, MAX(created_at) AS last_saved
FROM base GROUP BY debtor, claim_no, sei, protocol HAVING COUNT(*) > 1
"""

SAME_SLOT_REPEATS_SQL = f"""
WITH {AUDIT_BASE_SQL}
SELECT debtor, claim_no, sei, protocol, page_no, row_pos,
       COUNT(*) AS times_in_slot,
       MIN(created_at) AS first_saved, MAX(created_at) AS last_saved
FROM base GROUP BY debtor, claim_no, sei, protocol, page_no, row_pos HAVING COUNT(*) > 1
"""

UNSTABLE_SLOTS_SQL = f"""
WITH {AUDIT_BASE_SQL}
SELECT debtor, claim_no, page_no, row_pos,
       COUNT(*) AS rows,
       COUNT(DISTINCT sei) AS distinct_sei,
       COUNT(DISTINCT protocol) AS distinct_protocol,
       COUNT(DISTINCT rank_no) AS distinct_ranks,
       COUNT(DISTINCT amount_text) AS distinct_amounts
FROM base GROUP BY debtor, claim_no, page_no, row_pos
HAVING greatest(COUNT(DISTINCT sei), COUNT(DISTINCT protocol),
                COUNT(DISTINCT rank_no), COUNT(DISTINCT amount_text)) > 1
"""

_NUMBERS_BY = """
, items AS (SELECT {k} debtor, claim_no, sei, protocol, COUNT(*) AS n FROM base
            GROUP BY {k} debtor, claim_no, sei, protocol)
, slots AS (SELECT {k} debtor, claim_no, sei, protocol, page_no, row_pos, COUNT(*) AS n FROM base
            GROUP BY {k} debtor, claim_no, sei, protocol, page_no, row_pos)
, unstable AS (SELECT {k} debtor, claim_no, page_no, row_pos FROM base
               GROUP BY {k} debtor, claim_no, page_no, row_pos
               HAVING greatest(COUNT(DISTINCT sei), COUNT(DISTINCT protocol),
                               COUNT(DISTINCT rank_no), COUNT(DISTINCT amount_text)) > 1)
"""

AUDIT_SUMMARY_SQL = f"""
WITH {AUDIT_BASE_SQL} {_NUMBERS_BY.format(k="")}
SELECT CAST((SELECT COUNT(*) FROM base) AS BIGINT) AS total_rows,
       CAST((SELECT COUNT(*) FROM items WHERE n > 1) AS BIGINT) AS repeated_items,
       CAST((SELECT COALESCE(SUM(n - 1), 0) FROM items) AS BIGINT) AS item_excess,
       CAST((SELECT COUNT(*) FROM slots WHERE n > 1) AS BIGINT) AS same_slot_repeats,
       CAST((SELECT COALESCE(SUM(n - 1), 0) FROM slots) AS BIGINT) AS slot_excess,
       CAST((SELECT COUNT(*) FROM unstable) AS BIGINT) AS unstable_slots
"""

AUDIT_VERDICT_BY_ENTITY_SQL = f"""
WITH {AUDIT_BASE_SQL} {_NUMBERS_BY.format(k="entity_num,")}
, i AS (SELECT entity_num, SUM(n) AS total_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_items,
               SUM(n - 1) AS item_excess FROM items GROUP BY entity_num)
, s AS (SELECT entity_num, COUNT(*) FILTER (WHERE n > 1) AS same_slot_repeats,
               SUM(n - 1) AS slot_excess FROM slots GROUP BY entity_num)
, u AS (SELECT entity_num, COUNT(*) AS unstable_slots FROM unstable GROUP BY entity_num)
SELECT i.entity_num,
       CAST(i.total_rows AS BIGINT) AS total_rows,
       CAST(i.repeated_items AS BIGINT) AS repeated_items,
       CAST(i.item_excess AS BIGINT) AS item_excess,
       CAST(COALESCE(s.same_slot_repeats, 0) AS BIGINT) AS same_slot_repeats,
       CAST(COALESCE(s.slot_excess, 0) AS BIGINT) AS slot_excess,
       CAST(COALESCE(u.unstable_slots, 0) AS BIGINT) AS unstable_slots,
       CASE WHEN COALESCE(s.same_slot_repeats, 0) > 0 THEN 'error' ELSE 'ok' END AS verdict
FROM i LEFT JOIN s USING (entity_num) LEFT JOIN u USING (entity_num)
"""
