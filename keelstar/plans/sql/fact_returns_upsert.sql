-- uses: return_totals
FROM return_totals
