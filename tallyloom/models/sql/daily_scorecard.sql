-- uses: final_sides as sides, scored_sides
SELECT * EXCLUDE (as_of) FROM scored_sides
