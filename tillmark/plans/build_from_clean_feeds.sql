-- The clean rows take the names of the raw feeds, so the nested build reads them.
WITH clean AS (SELECT table_name, id FROM feed_verdicts WHERE reason IS NULL),
card_transactions AS (
    SELECT DISTINCT * FROM main.card_transactions
    WHERE id IN (SELECT id FROM clean WHERE table_name = 'card_transactions')
), payments AS (
    SELECT DISTINCT ON (id) * FROM main.payments
    WHERE id IN (SELECT id FROM clean WHERE table_name = 'payments')
    ORDER BY loaded_at DESC
), chargebacks AS (
    SELECT DISTINCT * FROM main.chargebacks WHERE id IN (SELECT id FROM clean WHERE table_name = 'chargebacks')
), kyc_kyb_check_steps AS (
    SELECT DISTINCT * FROM main.kyc_kyb_check_steps
    WHERE id IN (SELECT id FROM clean WHERE table_name = 'kyc_kyb_check_steps')
), sanctions_screenings AS (
    SELECT DISTINCT * FROM main.sanctions_screenings
    WHERE id IN (SELECT id FROM clean WHERE table_name = 'sanctions_screenings')
)
SELECT * FROM nested(gated_build)
