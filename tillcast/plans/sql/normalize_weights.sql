-- uses: choice_weights
SELECT kind, choice_id, weight, usable / nullif(sum(usable) OVER (PARTITION BY kind), 0) AS probability
FROM choice_weights
