-- uses: classify_ledger
SELECT * FROM classify_ledger WHERE line = 'A&P'
