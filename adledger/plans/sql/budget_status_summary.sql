SELECT budget_status, count(*) AS campaigns, CAST(round(sum(total), 2) AS DOUBLE) AS total_spend_usd,
       CASE WHEN budget_status = 'NO_BUDGET_ON_RECORD' THEN NULL
            ELSE CAST(round(sum(CAST(budget_usd AS DECIMAL(24,6))), 2) AS DOUBLE) END AS total_budget_usd
FROM budget_flags GROUP BY budget_status
