-- Each account's saved count and sum at its newest checkpoint.
SELECT account, n, total
FROM saved_state
QUALIFY row_number() OVER (PARTITION BY account ORDER BY checkpoint_id DESC) = 1
