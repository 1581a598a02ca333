-- uses: final_sides as sides, reconciled_sides
SELECT * EXCLUDE (as_of) FROM reconciled_sides
