-- uses: readable_records
SELECT record_id, unnest(from_json(fields, '{
    "kenteken": "VARCHAR", "voertuigsoort": "VARCHAR", "merk": "VARCHAR", "handelsbenaming": "VARCHAR",
    "inrichting": "VARCHAR", "eerste_kleur": "VARCHAR", "datum_eerste_toelating": "VARCHAR",
    "datum_eerste_tenaamstelling_in_nederland": "VARCHAR", "datum_tenaamstelling": "VARCHAR",
    "vervaldatum_apk": "VARCHAR", "catalogusprijs": "VARCHAR", "massa_ledig_voertuig": "VARCHAR",
    "aantal_zitplaatsen": "VARCHAR", "aantal_cilinders": "VARCHAR", "cilinderinhoud": "VARCHAR",
    "export_indicator": "VARCHAR", "wam_verzekerd": "VARCHAR"
}'))
FROM readable_records
WHERE dataset = 'vehicles'
