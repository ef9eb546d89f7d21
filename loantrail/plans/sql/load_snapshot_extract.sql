WITH lines AS (
    SELECT line_id, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, '|')] AS f
    FROM loan_extract_lines
    WHERE trim(line_text, ' ') != '' AND f[1] IS DISTINCT FROM 'SNAPSHOT_DATE'
),
fields AS (SELECT line_id, unnest(f) AS field, generate_subscripts(f, 1) AS place FROM lines),
misfits AS (
    SELECT DISTINCT line_id, true AS misfit FROM fields
    WHERE field IS NOT NULL AND NOT CASE
        WHEN place IN (1, 4, 5, 6, 7)
            THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
                 AND (try_cast(field AS DATE) >= DATE '0001-01-01') IS TRUE
        WHEN place BETWEEN 8 AND 13 THEN regexp_full_match(field, '-?0*\d{1,16}(\.\d{1,2})?')
        WHEN place = 18 THEN regexp_full_match(field, '-?0*\d{1,5}(\.\d{1,4})?')
        ELSE regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
    END
),
judged AS (
    SELECT line_id,
           CASE WHEN len(f) != 18 THEN 'field_count'
                WHEN misfit THEN 'bad_value'
                WHEN f[1] IS NULL OR f[3] IS NULL THEN 'missing_key'
                ELSE 'accepted' END AS status,
           if(status = 'accepted', f, NULL) AS v
    FROM lines
    LEFT JOIN misfits USING (line_id)
)
SELECT line_id, status,
       v[1]::DATE AS snapshot_date,
       v[2]::BIGINT AS customer_id,
       v[3]::BIGINT AS instr_nbr,
       v[4]::DATE AS instr_disburse_date,
       v[5]::DATE AS loan_maturity_date,
       v[6]::DATE AS instr_maturity_date,
       v[7]::DATE AS instr_withdraw_date,
       v[8]::DECIMAL(18, 2) AS instr_disburse_original_amt,
       v[9]::DECIMAL(18, 2) AS instr_disbur_lcy_amt,
       v[10]::DECIMAL(18, 2) AS instr_auth_lcy_amt,
       v[11]::DECIMAL(18, 2) AS instr_oustanding_lcy_amt,
       v[12]::DECIMAL(18, 2) AS instr_avg_oustanding_lcy_amt,
       v[13]::DECIMAL(18, 2) AS instr_payment_lcy_amt,
       v[14]::BIGINT AS instr_dpd_no,
       v[15]::BIGINT AS instr_dpd_max_no,
       v[16]::BIGINT AS instr_credit_code_cic,
       v[17]::BIGINT AS instr_credit_code_bf_cic,
       v[18]::DECIMAL(9, 4) AS ltv_ratio
FROM judged
