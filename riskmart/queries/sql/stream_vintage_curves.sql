-- uses: vintage_curves
SELECT * FROM vintage_curves
