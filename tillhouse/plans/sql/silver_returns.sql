-- uses: staged_returns
SELECT * FROM staged_returns WHERE quantity > 0
