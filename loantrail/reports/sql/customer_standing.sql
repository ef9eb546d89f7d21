-- Each active customer-month with its arrears, balance, classes and the book's last month.
WITH months AS (
    SELECT customer_id, snapshot_date,
           coalesce(max(days), 0) AS dpd,
           sum(coalesce(instr_oustanding_lcy_amt, 0))::DECIMAL(28, 2) AS balance,
           count(DISTINCT instr_nbr) AS contracts,
           max(instr_credit_code_cic) AS bureau_class,
           max(instr_credit_code_bf_cic) AS own_class
    FROM {rows_with_days}
    GROUP BY ALL
)
SELECT *,
       len([bar FOR bar IN [0, 10, 30, 60, 90] IF dpd > bar])::INT AS bucket,
       max(snapshot_date) OVER () AS last_month
FROM months
