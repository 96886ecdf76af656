-- uses: derived_lines
SELECT sku_code, year, month, amount FROM derived_lines WHERE line = 'NSV' AND preset = 'conventional'
