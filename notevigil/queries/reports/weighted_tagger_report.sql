-- The report from the chunks of the statistical taggers.
-- uses: entity_report
-- replaces: term_matches with tagged_matches
SELECT * FROM entity_report
