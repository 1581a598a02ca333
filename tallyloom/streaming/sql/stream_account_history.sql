-- uses: account_history
SELECT * FROM account_history
