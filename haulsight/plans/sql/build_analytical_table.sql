-- uses: analytical
SELECT * FROM analytical
