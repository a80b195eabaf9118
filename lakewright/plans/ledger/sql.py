"""DuckDB reference queries for the ledger jobs. Checksums are Spark-specific and are omitted."""

from lakewright.functions.sql import count_where, number, ratio, timestamp, utc_month

_ENTRIES = "entries AS (SELECT DISTINCT * REPLACE (upper(trim(currency, ' ')) AS currency) FROM ledger_entries)"

_QUOTES = f"""
answers AS (
    SELECT response_id, fetched_at, try_cast(body AS JSON) AS answer, {timestamp("answer ->> 'as_of'")} AS as_of
    FROM fx_responses
),
quoted AS (
    SELECT response_id, fetched_at, as_of, unnest(json_keys(answer, '$.rates')) AS currency,
           unnest(json_extract(answer, '$.rates.*')) AS quote
    FROM answers WHERE (answer ->> 'base') = 'USD' AND as_of IS NOT NULL
),
quotes AS (
    SELECT *, CASE json_type(quote) WHEN 'VARCHAR' THEN {number("quote ->> '$'", "DECIMAL(18,6)")}
                                    ELSE try_cast(quote::VARCHAR AS DECIMAL(18,6)) END AS rate
    FROM quoted WHERE rate > 0
),
corrected AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY currency, as_of ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

LEDGER_RECONCILIATION = f"""
WITH {_ENTRIES},
booked AS (SELECT account_id, count(*) AS n, sum(amount) AS total FROM entries GROUP BY ALL)
SELECT account_id, coalesce(n, 0) AS entry_count, coalesce(total, 0) AS ledger_total,
       closing_balance::DECIMAL(38,2) - opening_balance AS stated_change, ledger_total - stated_change AS difference,
       CASE WHEN accounts.account_id IS NULL THEN 'unknown_account' WHEN stated_change IS NULL THEN 'no_balance'
            WHEN difference <> 0 THEN 'mismatch' WHEN n IS NULL THEN 'no_entries' ELSE 'matched' END AS outcome
FROM booked FULL JOIN accounts USING (account_id)
"""

LEDGER_POINT_IN_TIME = f"""
WITH {_ENTRIES},
dated AS (SELECT *, unnest([DATE '2025-02-01', DATE '2025-04-01', DATE '2025-06-01']) AS cutoff_date FROM accounts),
joined AS (
    SELECT account_id, cutoff_date, opening_balance, amount, timezone('UTC', cutoff_date::TIMESTAMP) AS cutoff,
           booked_at < cutoff AS booked, recorded_at < cutoff AS recorded
    FROM dated LEFT JOIN entries USING (account_id)
)
SELECT account_id, cutoff_date,
       opening_balance + coalesce(sum(amount) FILTER (WHERE booked AND recorded), 0) AS balance_as_known,
       opening_balance + coalesce(sum(amount) FILTER (WHERE booked), 0) AS balance_restated,
       {count_where("booked AND NOT recorded")} AS late_entries
FROM joined GROUP BY account_id, cutoff_date, opening_balance
"""

FX_RATE_VERSIONS = f"""
WITH {_QUOTES},
changes AS (SELECT * FROM corrected QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY currency ORDER BY as_of))
SELECT currency, as_of AS valid_from, lead(as_of) OVER (PARTITION BY currency ORDER BY as_of) AS valid_to, rate,
       fetched_at AS known_since
FROM changes
"""

LEDGER_USD_VALUATION = f"""
WITH {_ENTRIES},
rated AS (
    SELECT entry_id, account_id, booked_at, entries.currency, amount,
           if(entries.currency = 'USD', 1, rate)::DECIMAL(18,6) AS rate,
           if(entries.currency = 'USD', NULL, valid_from) AS rate_valid_from
    FROM entries ASOF LEFT JOIN ({FX_RATE_VERSIONS}) AS fx ON entries.currency = fx.currency AND booked_at >= valid_from
)
SELECT *, {ratio("amount", "rate", 2, 38)} AS amount_usd FROM rated
"""

LEDGER_FX_RESTATEMENT = f"""
WITH {_ENTRIES}, {_QUOTES},
rated AS (
    SELECT entry_id, entries.currency, booked_at, amount,
           arg_max(rate, precedence) FILTER (WHERE fetched_at <= booked_at) AS rate_then,
           arg_max(rate, precedence) AS rate_now
    FROM entries
    JOIN (SELECT *, row_number() OVER (ORDER BY as_of, fetched_at, response_id) AS precedence FROM quotes) AS ranked
      ON entries.currency = ranked.currency AND as_of <= booked_at
    WHERE entries.currency <> 'USD' GROUP BY ALL
)
SELECT * EXCLUDE (amount), {ratio("amount", "rate_then", 2, 38)} AS usd_then,
       {ratio("amount", "rate_now", 2, 38)} AS usd_now
FROM rated WHERE rate_then <> rate_now
"""

ACCOUNT_HIERARCHY_FLATTEN = """
WITH RECURSIVE tree AS (
    SELECT account_id, [account_id] AS account_path FROM accounts
    WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, list_append(account_path, child.account_id)
    FROM tree JOIN accounts AS child ON child.parent_account_id = tree.account_id
)
SELECT account_id, account_path[1] AS root_account_id, (len(account_path) - 1)::INTEGER AS depth, account_path,
       account_path IS NULL AS is_cyclic,
       account_id NOT IN (SELECT parent_account_id FROM accounts WHERE parent_account_id IS NOT NULL) AS is_leaf
FROM accounts LEFT JOIN tree USING (account_id)
"""

ACCOUNT_GROUP_ROLLUP = f"""
WITH flat AS ({ACCOUNT_HIERARCHY_FLATTEN}),
members AS (SELECT unnest(account_path) AS owner, account_id AS member FROM flat)
SELECT owner AS account_id, depth, count(DISTINCT member) AS group_accounts,
       count(entry_id) FILTER (WHERE member = owner) AS own_entries, count(entry_id) AS group_entries,
       count(entry_id) - count(amount_usd) AS unvalued_entries, coalesce(sum(amount_usd), 0) AS group_usd
FROM members JOIN flat ON flat.account_id = owner
     LEFT JOIN ({LEDGER_USD_VALUATION}) AS valued ON valued.account_id = member
GROUP BY owner, depth
"""

LEDGER_BATCHED_MIGRATION = f"""
SELECT {utc_month("booked_at")} AS batch_month,
       {count_where("recorded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'")} AS history_rows,
       count(*) - history_rows AS synced_rows, count(*) AS source_rows, count(*) AS target_rows,
       coalesce(sum(amount), 0) AS source_amount, source_amount AS target_amount, true AS is_match
FROM ledger_entries GROUP BY batch_month
"""

LEDGER_SKEW_REPORT = """
WITH sizes AS (SELECT account_id, count(*) AS row_count FROM ledger_entries GROUP BY ALL)
SELECT (row_number() OVER ranked)::INTEGER AS rank_no, account_id, row_count,
       row_count / sum(row_count) OVER () AS row_share,
       sum(row_count) OVER ranked / sum(row_count) OVER () AS cumulative_share,
       row_count / median(row_count) OVER () AS times_median
FROM sizes WINDOW ranked AS (ORDER BY row_count DESC, account_id NULLS LAST) QUALIFY rank_no <= 20
"""

LEDGER_SKEWED_JOIN = """
SELECT entry_id, account_id, booked_at, amount, holder_name, segment, jurisdiction,
       accounts.currency AS account_currency, accounts.account_id IS NOT NULL AS account_found
FROM ledger_entries LEFT JOIN accounts USING (account_id)
"""
