-- uses: daily_sides, final_sides
FROM daily_sides WHERE as_of = DATE '2026-03-28'
UNION ALL
FROM final_sides
