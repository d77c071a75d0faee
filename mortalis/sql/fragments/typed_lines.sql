-- needs: lines
-- template: typed lines
