-- uses: derived_lines
SELECT preset, sku_code, year, month, amount FROM derived_lines WHERE line = 'Gross Profit'
