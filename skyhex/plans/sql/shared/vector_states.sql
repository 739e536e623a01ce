SELECT v.*, g.cell FROM vectors v LEFT JOIN grid g USING (lat, lon)
