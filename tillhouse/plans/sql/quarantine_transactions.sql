-- All columns but the time of the run.
-- uses: staged_transactions
SELECT *, 'Failed expectation: quantity > 0' AS quarantine_reasons FROM staged_transactions WHERE quantity <= 0
