WITH closing AS (
    SELECT instr_nbr, snapshot_date, sum(coalesce(instr_oustanding_lcy_amt, 0)) AS now
    FROM {active_contracts}
    GROUP BY ALL
),
opening AS (
    SELECT instr_nbr, last_day(snapshot_date + 1) AS snapshot_date, now AS was FROM closing
),
calendar AS (
    SELECT last_day(unnest(range(min(snapshot_date) + 1, max(snapshot_date), INTERVAL 1 MONTH)))
               AS snapshot_date
    FROM closing
)
SELECT snapshot_date,
       sum(coalesce(was, 0))::DECIMAL(28, 2) AS opening,
       sum(if(was IS NULL, coalesce(now, 0), 0))::DECIMAL(28, 2) AS entered,
       sum(if(now > was, now - was, 0))::DECIMAL(28, 2) AS increased,
       sum(if(now < was, was - now, 0))::DECIMAL(28, 2) AS decreased,
       sum(if(now IS NULL, coalesce(was, 0), 0))::DECIMAL(28, 2) AS exited,
       sum(coalesce(now, 0))::DECIMAL(28, 2) AS closing
FROM calendar
LEFT JOIN (SELECT * FROM opening FULL JOIN closing USING (instr_nbr, snapshot_date))
    USING (snapshot_date)
GROUP BY ALL
